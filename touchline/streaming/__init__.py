"""Streaming jobs that update tables incrementally as responses arrive.

Responses can arrive arbitrarily late and must still be processed, so there are no watermarks and state never
expires. The monitoring streams need only a few bytes per response, which they keep in Spark's state store. The other
streams need entire matches or lists, which they read from their target table to avoid storing them twice.

Every batch handler is idempotent and independent of batch order, so restarting from a checkpoint neither loses nor
duplicates data.
"""
