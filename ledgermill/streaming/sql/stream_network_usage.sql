${xrp_network_usage_corrected}
