"""Command line for the batch jobs, for use with ``spark-submit``.

    python -m wordloom word-count IN OUT [--parts 3]
    python -m wordloom term-frequency IN OUT [--format parquet|corpus]
    python -m wordloom inverse-document-frequency IN OUT [--total N] [--format ...] [--parts 3]
    python -m wordloom tfidf-join TF IDF OUT [--k 10]
    python -m wordloom corpus-to-tfidf CORPUS OUT_ROOT [--k 10]

Every output folder is replaced as a whole.
"""

from __future__ import annotations

import argparse
import sys

from wordloom.plans import jobs
from wordloom.session import build_session


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wordloom", description="term statistics jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count", help="count tokens of a folder of text files")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--parts", type=int, default=jobs.DEFAULT_PARTS)
    tf = sub.add_parser("term-frequency", help="augmented term frequency of every document")
    tf.add_argument("input")
    tf.add_argument("output")
    tf.add_argument("--format", choices=("parquet", "corpus"), default="parquet")
    idf = sub.add_parser("inverse-document-frequency", help="-ln(df / N) of every term")
    idf.add_argument("input")
    idf.add_argument("output")
    idf.add_argument("--total", type=int, default=None, help="N; defaults to the number of documents")
    idf.add_argument("--format", choices=("parquet", "corpus"), default="parquet")
    idf.add_argument("--parts", type=int, default=jobs.DEFAULT_PARTS)
    join = sub.add_parser("tfidf-join", help="each term's k highest-TF documents times IDF")
    join.add_argument("tf")
    join.add_argument("idf")
    join.add_argument("output")
    join.add_argument("--k", type=int, default=10)
    run = sub.add_parser("corpus-to-tfidf", help="intake, TF, IDF and the TF-IDF join from raw corpus files")
    run.add_argument("corpus")
    run.add_argument("out_root")
    run.add_argument("--k", type=int, default=10)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"wordloom-{args.job}")
    if args.job == "word-count":
        jobs.word_count_job(spark, args.input, args.output, args.parts)
    elif args.job == "term-frequency":
        jobs.term_frequency_job(spark, args.input, args.output, args.format)
    elif args.job == "inverse-document-frequency":
        jobs.inverse_document_frequency_job(spark, args.input, args.output, args.total, args.format, args.parts)
    elif args.job == "tfidf-join":
        jobs.tfidf_join_job(spark, args.tf, args.idf, args.output, args.k)
    elif args.job == "corpus-to-tfidf":
        jobs.corpus_files_to_tfidf_job(spark, args.corpus, args.out_root, args.k)
    return 0


if __name__ == "__main__":
    sys.exit(main())
