"""Jobs that build and analyze the raw Hedera tables."""
