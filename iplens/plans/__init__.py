"""Jobs: coverage of page views by IP ranges, the IP location table, text statistics."""
