"""Column expressions for parsing raw crawl text. Invalid input returns null instead of raising."""
