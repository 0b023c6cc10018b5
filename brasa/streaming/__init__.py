"""Structured Streaming forms of the landing jobs: each landed file is processed
as it arrives, with progress kept in a checkpoint so restarts resume."""

__all__ = [
    
    
]
