"""Readers and writers: candle files, the captured feed, candle topics and tables."""
