SELECT * FROM run_zone_shares
