select ticker, subsector from basket anti join read_ticker_map using (ticker)
