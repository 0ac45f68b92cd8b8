"""Incremental maintenance of the housing tables as sale records arrive:
record landing with de-duplication, the latest-sale snapshot, and monthly
sale counts - as Structured Streaming jobs and as a batch merge."""
