"""Reading the crawl log, stored pages and lookups; writing the log and tables."""
