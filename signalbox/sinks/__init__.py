"""Writers: keyed upserts, appends, buckets, retention and published tables."""
