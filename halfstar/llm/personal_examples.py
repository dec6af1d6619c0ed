"""Generate labelled PII training examples from an unlabelled corpus.

Corpus passages are labelled by pattern matching. Synthetic values are then injected in the many
formats that patterns cannot reliably identify, along with hard negatives. The tagger learns the
background distribution from the corpus, and the cases that patterns miss from the synthetic values.
"""

import math
import random
import re
import string
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty
from halfstar.llm.personal_patterns import find_pattern_spans
from halfstar.llm.span_tagger import SPANS_TYPE
from halfstar.llm.tasks import make_batch_udf
from halfstar.sources.scratch import materialize

N_PASSAGES = 7_000
PASSAGE_CHARS = 280
# Templates for synthetic values. "#" is a digit; see ``_fill_placeholder`` for named placeholders.
PII_TEMPLATES = {
    "email": (
        "{user}@{host}.{top}",
        "{user}@{host}.{name}.{top}",
        "{user} [at] {host} [dot] {top}",
        "{user} (at) {host} (dot) {top}",
        "{user}[at]{host}.{top}",
        "{user}(at){host}.{top}",
    ),
    "ip": ("{byte}.{byte}.{byte}.{byte}", "{byte}[.]{byte}[.]{byte}[.]{byte}"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "####-##-## ##:##:##",
        "####-####",
    ),
    *(
        "{byte}",
        "####",
        "######",
        "########",
        "#,###,###",
        "$##.##",
        "##.#%",
        "+##",
        "#.#####",
    ),
    *(
        "#.#",
        "v#.##.#",
        "#.#.{byte}",
        "({byte})",
        "[{byte}]",
        "(####)",
        "{byte}-{byte}",
        "## ###",
    ),
    *(
        "{name}{byte}",
        "@{name}",
        "{name}.{top}",
        "https://{host}.{top}/{name}",
        "({name})",
    ),
    *(
        "{name} at {name}",
        "{name}_{name}",
        "{name}-{name}",
        "{hex}",
        "{code}",
        "{signs}",
    ),
    *("{hex}", "{unspaced}", "{name}{name}{name}{name}", "{name}.{name}.{name}"),
)
PII_KINDS = tuple(PII_TEMPLATES)
KIND_BY_TEMPLATE = {
    template: kind
    for kind in PII_KINDS
    for template in PII_TEMPLATES[kind]
    if "#" in template
}
# Ambiguous text that may or may not be PII unless an exact pattern confirms it.
_POSSIBLE_PII_PATTERN = re.compile(
    r"(?:\d[ ().-]{0,2}){9}|[\[(]at[\])]|\[\.\]", re.IGNORECASE
)


def build_labelled_passages(docs: DataFrame, n_passages: int = N_PASSAGES) -> DataFrame:
    """Build about ``n_passages`` examples (``text``, ``spans``) from at most that many documents.

    Documents are sampled by hash and reused if the corpus is small. About half of the passages are
    centred on the text's first digit or ``@``. Null and empty texts are skipped.
    """
    hashed_docs = docs.select(
        text_or_empty().alias("text"), F.xxhash64("doc_id", "text").alias("draw")
    )
    centred_start = f"nullif(regexp_instr(text, '[0-9@]'), 0) - {PASSAGE_CHARS // 2}"
    start_expr = f"coalesce(if(draw % 2 = 0, {centred_start}, NULL), int(pmod(draw, length(text))))"
    passage_expr = f"substr(text, greatest({start_expr}, 1), {PASSAGE_CHARS})"
    sample_modulus = max(docs.count() // (2 * n_passages), 1)
    # The generator forces Spark to extract passages before the top-N sort rather than after it.
    passages = materialize(
        hashed_docs.filter(f"xxhash64(draw) % {sample_modulus} = 0 AND text <> ''")
        .selectExpr("draw", f"explode(array({passage_expr})) AS passage")
        .orderBy("draw")
        .limit(n_passages)
    )
    n_copies = math.ceil(n_passages / max(passages.count(), 1))
    label_udf = make_batch_udf(
        docs.sparkSession, _label_passage_batch, f"text string, spans {SPANS_TYPE}"
    )
    oversampled = passages.withColumn(
        "use", F.explode(F.sequence(F.lit(1), F.lit(n_copies)))
    )
    return oversampled.select(
        F.inline(F.array(label_udf(F.struct("passage", F.xxhash64("draw", "use")))))
    )


def build_labelled_passage(
    passage: str, seed: int
) -> tuple[str, list[tuple[str, int, int]]]:
    """Inject synthetic values between a passage's words and return the text and all PII spans."""
    rng = random.Random(seed)
    # Drop the first and last words, which may be truncated.
    passage = passage.partition(" ")[2].rpartition(" ")[0] or passage
    parts: list[tuple[str, str | None]] = []
    end = 0
    for span in sorted(find_pattern_spans(passage), key=lambda span: span.start):
        if span.start > end or not parts:
            parts += _inject_synthetic_values(passage[end : span.start], rng)
            parts.append((passage[span.start : (end := span.end)], span.kind))
    parts += _inject_synthetic_values(passage[end:], rng)
    if rng.random() < 0.2:
        parts = [*_generate_insertion(rng)[1:], *parts, *_generate_insertion(rng)[:2]]

    text, spans = "", []
    for part, kind in parts:
        spans += [(kind, len(text), len(text) + len(part))] * bool(kind)
        text += part
    return text, spans


def _label_passage_batch(rows: list[dict]) -> list[tuple]:
    return [build_labelled_passage(*row.values()) for row in rows]


def _inject_synthetic_values(
    text: str, rng: random.Random
) -> list[tuple[str, str | None]]:
    first_word, *remaining_words = _POSSIBLE_PII_PATTERN.sub(" ", text).split(" ")
    parts = [(first_word, None)]
    injection_rate = rng.choice([0.02, 0.1, 0.2])
    for word in remaining_words:
        parts += [
            *(
                _generate_insertion(rng)
                if rng.random() < injection_rate
                else [(" ", None)]
            ),
            (word, None),
        ]
    return parts


def _generate_insertion(rng: random.Random) -> list[tuple[str, str | None]]:
    """Generate a synthetic PII value or hard negative with a random prefix and suffix."""
    kind = rng.choice([*PII_KINDS, "email", "phone", *[None] * 6])
    template = rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
    value = re.sub(
        r"#|\{(\w+)\}", lambda match: _fill_placeholder(match[1], rng), template
    )
    prefix = rng.choice([" "] * 6 + ["\n", ": ", " (", " <", ' "', " id="])
    punctuation = _fill_placeholder("signs", rng)
    suffix = rng.choice([" "] * 4 + [". ", ", ", "\n", ".\n", ") ", f"{punctuation} "])
    use_uppercase = "@" in value and rng.random() < 0.1
    return [
        (prefix, None),
        (value.upper() if use_uppercase else value, kind),
        (suffix, None),
    ]


def _fill_placeholder(placeholder: str | None, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    random_name = partial(random_string, string.ascii_lowercase, 2, 8)
    match placeholder:
        case "name":
            return random_name()
        case "top":
            return rng.choice(["com", "org", "net", "edu", random_name()[:2]])
        case "host":
            return random_name() + rng.choice(
                ["", "", random_string(string.digits, 1, 2), f"-{random_name()}"]
            )
        case "user":
            suffix = rng.choice([random_name(), random_string(string.digits, 1, 4)])
            prefix = rng.choice([random_name(), random_name(), random_name().title()])
            return prefix + rng.choice(["", ".", ".", "_", "-", "+"]) + suffix
        case "byte":
            return str(rng.randrange(rng.choice([10, 256, 256, 256])))
        case "hex":
            return random_string("0123456789abcdef", 12, 40)
        case "code":
            return random_string(
                rng.choice([string.ascii_uppercase, "ABCDEF"]) + string.digits, 12, 40
            )
        case "unspaced":
            alphabet = rng.choice([string.ascii_lowercase, string.ascii_letters, "字"])
            return random_string(alphabet, 20, 300)
        case "signs":
            return rng.choice("!#$%&*;>?\"'|]}§") * rng.randint(1, 3)
    return rng.choice(string.digits)
