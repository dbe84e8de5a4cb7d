"""Structured Streaming versions of the batch loads.

A correction may arrive years after the original row, so there are no watermarks and late data is
never dropped. State that never expires is a poor fit for the state store. It is kept in
date-partitioned tables instead, and each micro-batch reads only the dates it affects.

Spark replays interrupted micro-batches. Every handler in this package is idempotent, which gives
the streams exactly-once semantics.
"""
