"""Cost, quality and usage analytics for the request logs of a language-model gateway."""

__version__ = "0.1.0"
