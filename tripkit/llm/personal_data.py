"""Personal data in documents: fixed forms, and identifiers that their surroundings give away.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed forms.
They are also the seeds of a search for identifiers of unknown form: the words
around them are patterns, and a pattern that mostly surrounds known identifiers
vouches for the other tokens it surrounds. Patterns and tokens form a graph over
which confidence is passed back and forth. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.session import stored

#: Each search starts where a run of its first characters starts, or where the last
#: match ended, and never takes a character back: linear in the length of the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit in it.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "id"

_SPAN = "struct<start:int,end:int,found:string,before:string,after:string>"


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    confidence: float = 0.8, rounds: int = 3, shortest: int = 6,
) -> DataFrame:
    """All personal data of every text, as spans of characters.

    Returns one row per input row: ``id``, ``content`` (a hash of the text) and
    ``email``, ``ip``, ``card``, ``phone`` and ``identifiers``, each an array of
    ``start`` and ``end`` (code points, end exclusive). Null and empty texts have none.

    A form's matches are leftmost and do not overlap; those that fail its check
    (parts of an address up to 255; 12 to 19 digits that pass Luhn; 9 to 15 digits)
    are dropped. Identifiers are words of at least ``shortest`` characters with a
    digit that patterns with a ``confidence`` as given vouch for after
    ``rounds`` exchanges between patterns and words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
        .select(
            "id", "content",
            _matches("EMAIL", "instr(text, '@') > 0", "true"),
            _matches("IP", "text RLIKE '[0-9]'", _IP_CHECK),
            _matches("CARD", "text RLIKE '[0-9]'", _CARD_CHECK),
            _matches("PHONE", "instr(text, '+') > 0", _PHONE_CHECK),
            _matches("TOKEN", "text RLIKE '[0-9]'", f"length(m.found) >= {shortest}"),
        ),
        "personal-data",
    )
    base = F.concat(*KINDS)
    words = rows.select("id", "content", base.alias("base"), F.explode("token").alias("word")).select(
        "id", "content", "word",
        F.expr("exists(base, b -> b.start < word.end AND b.end > word.start)").alias("seed"),
    )
    forms = rows.select(F.explode(base).alias("word"), F.lit(True).alias("seed"))
    known = _vouched(words.where("NOT seed").select("word", "seed").union(forms), confidence, rounds)
    spans = F.collect_set(F.struct("word.start", "word.end")).alias("identifiers")
    extra = words.where("NOT seed").join(known, F.col("word.found") == F.col("instance")).groupBy("id", "content").agg(spans)
    extra = extra.withColumnsRenamed({"id": "other_id", "content": "other_content"})
    joined = rows.join(extra, F.expr("id <=> other_id AND content = other_content"), "left")
    plain = [F.transform(k, lambda m: F.struct(m["start"], m["end"])).alias(k) for k in KINDS]
    none = F.expr("CAST(array() AS array<struct<start:int,end:int>>)")
    return joined.select("id", "content", *plain, F.array_sort(F.coalesce("identifiers", none)).alias("identifiers"))


_DIGITS = "regexp_replace(m.found, '[^0-9]', '')"
_IP_CHECK = r"forall(split(m.found, '[.]'), p -> length(ltrim('0', p)) <= 3 AND coalesce(try_cast(ltrim('0', p) AS int), 0) <= 255)"
_CARD_CHECK = f"length({_DIGITS}) BETWEEN 12 AND 19 AND luhn_check({_DIGITS})"
_PHONE_CHECK = f"length({_DIGITS}) BETWEEN 9 AND 15"


#: Matches whose places are added up in one growing array; longer lists are cut into parts of this size.
PART = 1000


def _matches(name: str, possible: str, check: str) -> Column:
    """The matches of a form with their places and neighbouring words.

    Places come from the lengths of the matches and of the pieces between them: first
    those where each part begins, then those within the parts. What stands right at a
    match, such as a comma, is no neighbouring word.
    """
    pattern = "r'" + {"EMAIL": EMAIL, "IP": IP, "CARD": CARD, "PHONE": PHONE, "TOKEN": TOKEN}[name] + "'"
    pieces = f"""zip_with(zip_with(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0),
                          (piece, found) -> named_struct('piece', piece, 'found', found)),
                 slice(split(text, {pattern}, -1), 2, 2147483646),
                 (x, next) -> named_struct('piece', x.piece, 'found', x.found, 'next', next))"""
    parts = f"transform(sequence(0, (size(pieces) - 1) DIV {PART}), k -> slice(pieces, k * {PART} + 1, {PART}))"
    begins = """aggregate(parts, named_struct('at', 0, 'all', CAST(array() AS array<int>)),
            (s, part) -> named_struct(
                'at', s.at + aggregate(part, 0, (n, x) -> n + length(x.piece) + coalesce(length(x.found), 0)),
                'all', concat(s.all, array(s.at))),
            s -> s.all)"""
    within = f"""aggregate(part, named_struct('at', begin, 'all', CAST(array() AS array<{_SPAN}>)),
            (s, x) -> named_struct(
                'at', s.at + length(x.piece) + coalesce(length(x.found), 0),
                'all', IF(x.found IS NULL, s.all, concat(s.all, array(named_struct(
                    'start', s.at + length(x.piece), 'end', s.at + length(x.piece) + length(x.found), 'found', x.found,
                    'before', lower(substring_index(rtrim(translate(regexp_replace(right(x.piece, 60), r'\\S+$', ''), '\\n\\r\\t', '   ')), ' ', -1)),
                    'after', lower(substring_index(ltrim(translate(regexp_replace(left(x.next, 60), r'^\\S+', ''), '\\n\\r\\t', '   ')), ' ', 1))))))),
            s -> s.all)"""
    placed = f"flatten(zip_with(parts, {begins}, (part, begin) -> {within}))"
    # Lambda variables hold the pieces and the parts, so each is computed once.
    placed = f"transform(array({pieces}), pieces -> transform(array({parts}), parts -> {placed})[0])[0]"
    return F.expr(f"IF({possible}, filter({placed}, m -> {check}), CAST(array() AS array<{_SPAN}>)) AS {name.lower()}")


def _vouched(words: DataFrame, confidence: float, rounds: int) -> DataFrame:
    """Words without a known form that confident patterns surround; seeds are the matches of the forms."""
    sides = F.array(F.concat(F.lit("< "), "word.before"), F.concat(F.lit("> "), "word.after"))
    edges = stored(
        words.select(F.col("word.found").alias("instance"), "seed", F.explode(sides).alias("pattern"))
        .where("length(pattern) > 2").groupBy("instance", "pattern").agg(F.max("seed").alias("seed")),
        "patterns",
    )
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"))
        instances = (
            edges.join(patterns, "pattern").groupBy("instance")
            .agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("trust"))).alias("score"))
        )
        scored = edges.join(instances, "instance")
    return scored.where(~F.col("seed") & (F.col("score") >= confidence)).select("instance").distinct()


def described(kinds: dict[str, str]) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of ``kinds`` (kind: column), joined by commas."""
    each = [
        F.expr(f"transform({column}, s -> named_struct('start', s.start, 'rank', {n}, 'end', s.end, 'kind', '{kind}'))")
        for n, (kind, column) in enumerate(kinds.items())
    ]
    written = F.transform(F.array_sort(F.concat(*each)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(written, ",")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind, as in ``<EMAIL>``.

    Where spans overlap, the first one's kind stands for all of them. Rows
    without personal data, null texts among them, stay as they are.
    """
    found = find_personal_data(docs, id_col, text_col)
    names = [*KINDS, "identifiers"]
    labelled = F.concat(*(
        F.expr(f"transform({name}, s -> named_struct('start', s.start, 'end', s.end, 'mask', '<{name.removesuffix('entifiers').upper()}>'))")
        for name in names
    ))
    masks = found.select(F.col("id").alias("_id"), F.col("content").alias("_content"), F.array_sort(labelled).alias("_masks"))
    masks = stored(masks.where("size(_masks) > 0").distinct(), "masks")
    text = f"`{text_col}`"
    masked = F.expr(f"""aggregate(_masks, named_struct('at', 0, 'out', CAST(array() AS array<string>)),
        (s, x) -> named_struct('at', greatest(s.at, x.end), 'out', IF(x.start < s.at, s.out,
            concat(s.out, array(substring({text}, s.at + 1, x.start - s.at), x.mask)))),
        s -> concat(array_join(s.out, ''), substring({text}, s.at + 1)))""")
    same = F.expr(f"`{id_col}` <=> _id AND xxhash64(coalesce({text}, '')) = _content")
    # Masks grow with the corpus, so they are never sent to every task.
    joined = docs.join(masks.hint("merge"), same, "left")
    return joined.withColumn(text_col, F.when(F.col("_masks").isNull(), F.col(text_col)).otherwise(masked)).select(*docs.columns)
