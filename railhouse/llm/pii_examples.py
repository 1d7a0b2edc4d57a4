"""Generate labelled PII spans from an unlabelled corpus to train the PII tagger.

Corpus snippets provide natural-language context. Synthetic PII is injected into them, including
formats the rules cannot validate, along with hard negatives: numbers and codes that resemble PII.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm.columns import bounded_sample, sanitize_text
from railhouse.llm.execution import map_columns
from railhouse.llm.pii_rules import PII_KINDS, Span, find_rule_spans
from railhouse.scratch import materialize_parquet

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

# Templates for synthetic values. "#" is a digit; see ``_fill_template`` for the named placeholders.
_PII_TEMPLATES = {
    "email": (
        "{name}@{name}.{top}",
        "{name}.{name}@{name}.{top}",
        "{name}.##@{name}#.{name}.{top}",
        "{name}_{name}##@{name}-{name}.{top}",
        "{name}[at]{name}[dot]{top}",
        "{name}.{name}(at){name}.{top}",
    ),
    "ip": ("{octet}.{octet}.{octet}.{octet}", "{octet}[.]{octet}[.]{octet}[.]{octet}"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "######",
    "#.#",
    "#.##.#",
    "20##-##-##",
    "##/##/19##",
    "##.##.20##",
    "##:##:##",
    "19##-20##",
    "(19##)",
    "$#,###.##",
    "#,###,###",
    "+##%",
    "@{name}",
    "{name}.{top}",
    "https://{name}.{top}/{name}/###",
    "{name}={hex}",
    '"{hex}"',
    "{code}",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "co.uk")
_CONTEXT_TEMPLATES = ("{}", "{}", "{}", "{}", "{}.", "{},", "{}!", "<{}>")

_SNIPPET_CHARACTERS = 160
_INJECTIONS_PER_SNIPPET = 3
_PII_CANDIDATE_PATTERN = re.compile("[0-9@]")


def generate_synthetic_examples(
    documents: DataFrame,
    max_snippets: int = 2_000,
    variants: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_snippets`` snippets and return ``variants`` (text, spans) rows for each."""
    text = sanitize_text(text_column)
    num_starts = F.greatest(F.length("text") - _SNIPPET_CHARACTERS, F.lit(0)) + 1
    start = (F.pmod(F.hash("text"), num_starts) + 1).cast("int")
    snippets = documents.select(text.alias("text")).select(
        F.xxhash64("text").alias("seed"),
        F.substring("text", start, _SNIPPET_CHARACTERS),
    )

    def generate_batch(seeds: pa.Array, texts: pa.Array) -> dict:
        examples = [
            inject_synthetic_pii(snippet, Random(seed + row_index * variants + variant))
            for row_index, (seed, snippet) in enumerate(
                zip(seeds.to_pylist(), texts.to_pylist())
            )
            for variant in range(variants)
        ]
        texts, spans = zip(*examples)
        return {"text": pa.array(texts), "spans": pa.array(spans, pa.list_(SPAN_TYPE))}

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return materialize_parquet(
        map_columns(
            bounded_sample(snippets, max_snippets, "seed"), generate_batch, schema
        )
    )


def inject_synthetic_pii(snippet: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic values between a snippet's words and return the text and its PII spans.

    The original words are labelled by the rules. Words that might be PII but match no rule are
    dropped to avoid label noise.
    """
    words = [(word, find_rule_spans(word)) for word in snippet.split(" ")]
    words = [
        (word, spans)
        for word, spans in words
        if spans or not _PII_CANDIDATE_PATTERN.search(word)
    ]
    for _ in range(rng.randint(1, _INJECTIONS_PER_SNIPPET)):
        kind = rng.choice([*PII_KINDS, None, None, None])
        value = _fill_template(
            rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)), rng
        )
        value = value.upper() if snippet.isupper() else value
        context_template = rng.choice(_CONTEXT_TEMPLATES)
        start = context_template.index("{")
        spans = [Span(kind, start, start + len(value))] if kind else []
        words.insert(
            rng.randint(0, len(words)), (context_template.format(value), spans)
        )

    text_spans, offset = [], 0
    for word, spans in words:
        text_spans += [
            Span(kind, offset + start, offset + end) for kind, start, end in spans
        ]
        offset += len(word) + 1
    return " ".join(word for word, _ in words), text_spans


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "{name}": lambda: random_string(string.ascii_lowercase, 2, 8),
        "{top}": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "{octet}": lambda: str(rng.randrange(256)),
        "{hex}": lambda: random_string("0123456789abcdef", 12, 40),
        "{code}": lambda: random_string(string.ascii_uppercase + string.digits, 6, 20),
    }
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), template)
