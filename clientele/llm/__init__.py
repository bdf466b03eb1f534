"""Jobs that turn a crawl into training text: quality, duplicates, leaks, personal data, mixing, extraction."""
