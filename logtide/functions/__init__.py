"""Column expressions used by the operators: log-line parsing, URL rules, dates."""

from logtide.functions import clf, dates, urls

__all__ = ["clf", "dates", "urls"]
