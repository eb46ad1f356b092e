"""wordloom: term statistics over text corpora, written as Spark DataFrame jobs.

The library counts words, scores terms with augmented term frequency and
inverse document frequency, and keeps a per-term index of the best documents.
Every step is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, so Catalyst plans it and the cluster scales it.

Layout:

* ``wordloom.functions``  column expressions (tokenizing rules, validation).
* ``wordloom.sources``    readers and writers for tables and text folders.
* ``wordloom.operators``  the operators: counts, scores, rankings, sketches.
* ``wordloom.plans``      end-to-end jobs over the review tables.
* ``wordloom.streaming``  incremental versions of the jobs on Structured Streaming.

The core operators are also available from the package itself.
"""

from wordloom.operators.counts import word_count
from wordloom.operators.scoring import (
    document_frequency,
    inverse_document_frequency,
    term_frequency,
    tfidf_join,
    tfidf_top_documents,
    top_documents_per_term,
)
from wordloom.operators.tokens import (
    distinct_terms,
    document_terms,
    line_token_counts,
    max_term_count,
    term_counts,
    tokenize,
)
from wordloom.session import build_session, work_dir

__all__ = [
    "build_session",
    "distinct_terms",
    "document_frequency",
    "document_terms",
    "inverse_document_frequency",
    "line_token_counts",
    "max_term_count",
    "term_counts",
    "term_frequency",
    "tfidf_join",
    "tfidf_top_documents",
    "tokenize",
    "top_documents_per_term",
    "word_count",
    "work_dir",
]
