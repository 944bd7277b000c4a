"""Jobs that fetch data from providers and process landed API traffic."""
