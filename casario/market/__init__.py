"""Market analytics on listings: prices, trends, supply and its geographic distribution."""
