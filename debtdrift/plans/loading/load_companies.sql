select ticker, cik, name, subsector from basket join read_ticker_map using (ticker)
