"""Run a corpus operator on a data directory: ``python -m tillsight.llm NAME DATA_DIR``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillsight.llm import queries
from tillsight.session import get_cluster_session, get_local_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_model_scores,
        queries.quality_rules,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.personal_data,
        queries.license_labels,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.sampled_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillsight.llm", description=queries.__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and the other tables"
    )
    parser.add_argument("--save", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this machine"
    )
    options = parser.parse_args(argv)

    spark = get_local_session() if options.local else get_cluster_session()
    result_df = QUERIES[options.name](spark, options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
