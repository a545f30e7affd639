"""Runnable jobs over a folder of claim tables."""
