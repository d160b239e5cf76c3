"""WARC archives of web pages, indexed for record lookup without a full scan."""
