"""Streaming jobs that update tables as files arrive.

None of them sets a watermark: offers and exports can arrive weeks late, and late data must not be dropped.
"""
