"""Web crawl processing: URL filtering, WARC archives and main-text extraction."""
