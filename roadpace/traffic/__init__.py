"""Traffic analytics: volumes, speeds and delays by site, road segment and region, plus road network analysis."""
