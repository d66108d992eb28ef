"""Structured Streaming jobs that incrementally update tables and predictions as files arrive.

Each ``*_writer`` function builds a configured ``DataStreamWriter`` from a stream; the caller sets
the trigger and starts it. The jobs in ``__all__`` run those writers on all available files in an
``inbox`` directory or, if none is given, backfill from the stored input table. No job uses a
watermark, because corrections can arrive arbitrarily late and must never be dropped.
"""
