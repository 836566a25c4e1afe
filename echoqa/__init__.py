"""echoqa: documentation question answering with answer reuse, as Spark jobs.

The library turns crawled documentation pages into chunked, embedded indexes,
retrieves the best chunks for each question, renders prompts for a generator
the caller supplies, and keeps an answer history so that similar questions
reuse earlier answers. Every operator is a DataFrame or Structured Streaming
job; Python only runs inside Arrow-batched pandas functions where NumPy does
the vector arithmetic.
"""

__version__ = "0.1.0"
