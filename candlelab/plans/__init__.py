"""Jobs: operators composed over the stored inputs, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as Parquet:
``candle_files``, ``feed_messages``, ``kafka_candles`` and ``pair_registry``.
Jobs that must write tables write them through ``TableStore`` under the
session's table root.
"""
