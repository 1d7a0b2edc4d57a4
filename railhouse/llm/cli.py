"""Subcommands for the corpus operators. Each reads Parquet and writes its full results."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.cli.arguments import Commands, argument
from railhouse.llm import (
    bpe,
    chat,
    embeddings,
    fingerprints,
    packing,
    pii,
    simhash,
    substrings,
    toxicity,
    warc,
)
from railhouse.llm.pii_examples import generate_synthetic_examples
from railhouse.sources.tables import write_parquet

COMMANDS = Commands()

INPUT_ARG = argument("input", help="a Parquet file or folder")
OUTPUT_ARG = argument(
    "output", help="the Parquet folder to write; earlier output is replaced"
)
TOKENIZER_ARG = argument("--tokenizer", required=True, help="a local tokenizer.json")


def _read_input(spark: SparkSession, args) -> DataFrame:
    return spark.read.parquet(args.input)


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument(
        "--labels", required=True, help="Parquet with doc_id and a grade; 0 is harmless"
    ),
    argument("--grade-column", default="toxic"),
    argument("--max-severity", type=float, default=toxicity.MAX_SEVERITY),
)
def drop_toxic(spark, args):
    """Fit a toxicity severity model on the labelled documents and keep low-scoring documents."""
    documents = _read_input(spark, args)
    labels = spark.read.parquet(args.labels)
    model = toxicity.fit_severity_model(documents, labels, args.grade_column)
    return write_parquet(
        toxicity.drop_toxic(documents, model, args.max_severity), args.output
    )


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument("--max-distance", type=int, default=simhash.MAX_DISTANCE),
)
def drop_near_duplicates(spark, args):
    """Keep one document per group of near-duplicates, based on SimHash Hamming distance."""
    deduplicated_df = simhash.drop_near_duplicates(
        _read_input(spark, args), max_distance=args.max_distance
    )
    return write_parquet(deduplicated_df, args.output)


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument("--window", type=int, default=substrings.WINDOW_WORDS),
)
def remove_repeats(spark, args):
    """Remove every passage of at least WINDOW words that occurs more than once."""
    cleaned_df = substrings.remove_repeated_passages(
        _read_input(spark, args), args.window
    )
    return write_parquet(cleaned_df, args.output)


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument("--examples", help="Parquet with text and spans (default: made up)"),
)
def redact(spark, args):
    """Train the PII tagger and replace PII detected by the tagger or rules with placeholders."""
    documents = _read_input(spark, args)
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(documents)
    )
    return write_parquet(pii.redact(documents, pii.train_tagger(examples)), args.output)


@COMMANDS.add(INPUT_ARG, OUTPUT_ARG, TOKENIZER_ARG)
def encode(spark, args):
    """Replace each document's text with its token_ids."""
    documents = _read_input(spark, args)
    codec = bpe.Codec.load(
        spark, args.tokenizer, bpe.build_lexicon(documents, args.tokenizer)
    )
    return write_parquet(bpe.encode(documents, codec).drop("text"), args.output)


@COMMANDS.add(INPUT_ARG, OUTPUT_ARG, TOKENIZER_ARG)
def decode(spark, args):
    """Replace each row's token_ids with the decoded text."""
    decoded_df = bpe.decode(
        _read_input(spark, args), bpe.Codec.load(spark, args.tokenizer)
    )
    return write_parquet(decoded_df.drop("token_ids"), args.output)


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument(
        "--end-id", type=int, required=True, help="the id that closes each document"
    ),
    argument("--pad-id", type=int, required=True),
    argument("--length", type=int, default=packing.SEQUENCE_LENGTH),
)
def pack(spark, args):
    """Pack encoded documents into one row per training sequence."""
    segments = packing.pack(_read_input(spark, args), args.end_id, args.length)
    return write_parquet(
        packing.assemble_sequences(segments, args.pad_id, args.length), args.output
    )


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    TOKENIZER_ARG,
    argument(
        "--train-on-end",
        action="store_true",
        help="mask in each answer's closing token",
    ),
)
def format_chats(spark, args):
    """Render and encode conversations, with a loss mask over assistant messages."""
    turns = _read_input(spark, args)
    formatted_df = chat.format_conversations(
        turns, args.tokenizer, train_on_end=args.train_on_end
    )
    return write_parquet(formatted_df, args.output)


@COMMANDS.add(INPUT_ARG, OUTPUT_ARG)
def fingerprint(spark, args):
    """Replace each document's text with its Order MinHash signature."""
    signatures = fingerprints.with_signatures(_read_input(spark, args))
    return write_parquet(signatures.drop("text"), args.output)


@COMMANDS.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument("--min-cosine", type=float, default=embeddings.MIN_COSINE),
)
def group_embeddings(spark, args):
    """Find each vector's near-duplicate links and group among vectors with the same label."""
    groups = embeddings.find_near_duplicate_vectors(
        _read_input(spark, args), args.min_cosine
    )
    return write_parquet(groups, args.output)


@COMMANDS.add(INPUT_ARG, argument("archive", help="a new folder for the WARC files"))
def archive_pages(spark, args):
    """Write pages as dictionary-compressed WARC files and list the files written."""
    return warc.write_archives(_read_input(spark, args), args.archive)


@COMMANDS.add(argument("archive", help="a folder that archive-pages wrote"), OUTPUT_ARG)
def extract_pages(spark, args):
    """Extract every record and its payload from a WARC archive."""
    records = warc.resolve_revisits(warc.read_archives(spark, args.archive))
    return write_parquet(records, args.output)
