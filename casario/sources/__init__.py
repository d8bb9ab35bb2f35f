"""Data sources: the crawl archive, the landing folder, and archive replay into a landing folder."""
