"""Lazy DataFrame-to-DataFrame transforms. They perform no I/O and do not depend on the current time."""
