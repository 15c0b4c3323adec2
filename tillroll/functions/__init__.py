"""Column expressions: cleaning, casting, date parsing and calendar keys."""

from tillroll.functions import cleaning

__all__ = ["cleaning"]
