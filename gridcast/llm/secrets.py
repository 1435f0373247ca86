"""Leaked credentials in texts, with DataFrame functions only.

Candidates are long tokens with digits, values of any length that are
assigned to a credential word or quoted after one, and private keys from their first line to their last. A random forest, trained from labelled
findings, tells credentials from hashes, identifiers and paths by length,
changes between kinds of characters, coverage by dictionary words, and the words
and path around the candidate.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline as Steps
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.frames import free_name

CREDENTIAL_WORDS = r"(?i:token(?!s|i)|secret(?!ar)|passw|passphrase|passcode|pwd|_pass(?![a-z])|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|bearer|credential)"
_NAME = rf"(?<![\w.-])[\w.-]{{0,60}}?{CREDENTIAL_WORDS}[\w.-]{{0,60}}+"
_ASSIGNED = r"[\"'`\])]{0,2}[ \t]{0,8}(?:=>|:=|={1,3}|:)[ \t]{0,8}(?i:(?:bearer|basic|token)[ \t]+)?"
_OPENING = r"(?:\"(?=[^\"\n]++\")|'(?=[^'\n]++')|`(?=[^`\n]++`))"
#: Name and value in a web address, with the name as first group.
_IN_ADDRESS = rf"((?<=[?&]){_NAME}=)[^\s&#\"'`<>]+"
#: A private key with its first and last line; the longest in use are well below this many characters.
_KEY_BLOCK = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----[\s\S]{0,100000}?-----END [A-Z0-9 ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"
#: A value and, as second group, the credential word and all else up to it. Without quotes a value ends at white space.
_AFTER_WORD = (
    rf"({_NAME}(?:{_ASSIGNED}(?:{_OPENING}|(?=[^\s\"'`]))|(?:[ \t][ \t\w]{{0,24}})?(?<!\w){_OPENING}))"
    rf"(?:{_KEY_BLOCK}|" r"(?<=\")[^\"\n]+|(?<=')[^'\n]+|(?<=`)[^`\n]+|(?<![\"'`])\S*[^\s.,;)\]}\"'`])"
)
#: At least 20 characters of a token alphabet, one of them a digit, and padding.
_LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
CANDIDATE = f"{_IN_ADDRESS}|{_AFTER_WORD}|{_KEY_BLOCK}|{_LONG}"
CONTEXT_CHARS = 40
MASK = "[SECRET]"

#: Words of names, paths and placeholders; a credential hardly ever spells one.
DICTIONARY = (
    "about account admin after archive article assets author backup before build button cache change class client code color common "
    "config content count create data date default delete demo detail document download error event example export field file filter "
    "first font footer form format forum group header height help home html icon image import index info input item last layout left "
    "level library license limit line link list local login main manager menu message method mobile model module month name network "
    "news node note number object order output package page parent path photo post preview print product profile project public query "
    "read record release report request response result right sample search section select server service session setting share show "
    "size sort source start static status style submit summary table task template test text theme time title type update upload user "
    "value version video view week width window year"
).split()
HARMLESS_WORDS = r"(?i)(commit|sha-?[0-9]|md5|hash|checksum|digest|uuid|guid|revision|etag|session.?id|trace|build|version)"
_PLAIN_WORD = (
    "element_at(split('required string none true false null optional hidden the your this not empty love that must missing invalid expired "
    "forgotten reset success river letter garden never always here unknown default input value', ' '), cast(1 + crc32(k) % 31 as int))"
)
#: What stands before and after a value, how it is written, and whether it is a credential. All values are made up from checksums.
PLACES = (
    ('token = "', '"', "sha1(k)", 1),
    ('api_key: "', '"', "substr(base64(sha2(k, 256)), 1, 32)", 1),
    ("Authorization: Bearer ", "\n", "translate(base64(sha2(k, 512)), '=', '')", 1),
    ("AWS_SECRET_ACCESS_KEY=", "\n", "substr(base64(sha1(k)), 1, 40)", 1),
    ("password='", "'", "substr(base64(md5(k)), 3, 24)", 1),
    ("the key ", " was sent", "concat('sk-', md5(k))", 1),
    ('password = "', '"', "concat(initcap(substr(translate(sha1(k), '1234567', 'rtlmnop'), 1, 3 + k % 6)), substr('&!@#%^*?', 1 + k % 8, 1), k % 97)", 1),
    ("db_password: ", "\n", "concat(substr(translate(md5(k), '0123456789', 'ghijklmnop'), 1, 4 + k % 7), k % 997)", 1),
    ("PASSWORD=", "\n", "concat(substr(base64(sha1(k)), 3, 5 + k % 9), substr('&!@#%^*$', 1 + k % 8, 1), substr(md5(k), 1, 2))", 1),
    ("pwd='", "'", "substr(translate(sha1(k), '0123456789', 'ghijklmnop'), 1, 6 + k % 14)", 1),
    ("token=", "&page=2", "translate(substr(base64(sha2(k, 256)), 1, 12 + k % 20), '0123456789', 'ghijKLMNOP')", 1),
    ('the password is "', '"', "concat(substr(translate(md5(k), '0123456', 'ghijklm'), 1, 5 + k % 6), k % 89)", 1),
    ('"password": "', '"', f"concat({_PLAIN_WORD}, ' ', reverse({_PLAIN_WORD}), ' ', {_PLAIN_WORD})", 1),
    ("", "\n", "concat('-----BEGIN PRIVATE KEY-----\n', base64(sha2(k, 512)), '\n', base64(sha2(reverse(k), 512)), '\n-----END PRIVATE KEY-----')", 1),
    ("secret = '", "'", f"concat({_PLAIN_WORD}, if(k % 2 = 0, '', {_PLAIN_WORD}))", 1),
    ("password: ", " and", _PLAIN_WORD, 0),
    ("The secret: ", " of", _PLAIN_WORD, 0),
    ('token type = "', '"', _PLAIN_WORD, 0),
    ("password = ", "\n", f"concat({_PLAIN_WORD}, substr('.(', 1 + k % 2, 1), {_PLAIN_WORD}, '()')", 0),
    ("api_key=", "\n", f"concat(substr('$<{{%', 1 + k % 4, 1), upper({_PLAIN_WORD}), '_KEY', substr('}}>}}%', 1 + k % 4, 1))", 0),
    ('the secret of "', '"', f"concat(initcap({_PLAIN_WORD}), ' ', {_PLAIN_WORD}, ' and ', {_PLAIN_WORD})", 0),
    ("fixed in commit ", " by", "sha1(k)", 0),
    ("sha256: ", "\n", "sha2(k, 256)", 0),
    ("https://example.org/assets/", ".css", "concat('main-', md5(k))", 0),
    ("see /home/user/", "/index", "concat('project_report_version_', k)", 0),
    ("request uuid ", " ended", "concat(substr(md5(k), 1, 8), '-4000-8000-9000-', substr(md5(k), 9, 12))", 0),
    ("order number ", ", thanks", "substr(translate(sha1(k), 'abcdef', '123456'), 1, 24)", 0),
    ("call ", "(", "concat('create_default_table_index_', pmod(k, 90))", 0),
    ("and ", " then", "concat('ErerThndLyouIngthe', k, 'ationEd')", 0),
)


def features() -> dict[str, Column]:
    """What the forest sees of a finding."""
    return {
        "length": F.length("value"),
        "transitions": F.regexp_count("value", F.lit("[a-z](?=[0-9A-Z])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])")) / F.length("value"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(40)),
        "digits": F.regexp_count("value", F.lit("[0-9]")) / F.length("value"),
        "hexadecimal": F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "dictionary": 1 - F.length(F.regexp_replace("value", f"(?i)({'|'.join(DICTIONARY)})", "")) / F.length("value"),
        "punctuation": F.regexp_count("value", F.lit(r"[^\w\s+/=.-]")) / F.length("value"),
        "one_word": F.col("value").rlike("^[A-Za-z]?([a-z]+|[A-Z]+)$"),
        "spaces": F.regexp_count("value", F.lit(r"\s")),
        "key_block": F.col("value").startswith("-----BEGIN "),
        "refers": F.col("value").rlike(r"^[$<{%\[]|[(\[]|^[A-Za-z_]+(\.[A-Za-z_]+)+$"),
        "in_path": F.col("value").contains("/") | F.col("before").rlike(r"[/\\.]$|://\S*$") | F.col("after").rlike(r"^([/\\]|\.[a-z])"),
        "assigned": F.col("before").rlike(r"[=:]>?\s*[\"'`]?$"),
        "quoted_for_word": F.col("before").rlike(rf"{CREDENTIAL_WORDS}\w{{0,4}}[\"'`\])]{{0,2}}\s*[=:]+>?\s*[\"'`]$"),
        "quoted": F.col("before").rlike("[\"'`]$"),
        "credential_words": F.col("before").rlike(CREDENTIAL_WORDS),
        "harmless_words": F.col("before").rlike(HARMLESS_WORDS),
    }


def _cut(text: str) -> dict[str, Column]:
    """The candidate ``values`` of a text and what lies ``between`` them, one part more."""
    whole, *names = (F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(group)) for group in range(3))
    names = F.zip_with(*names, lambda a, b: F.concat(a, b))
    values = F.zip_with(whole, names, lambda found, name: F.substring(found, F.length(name) + 1, F.length(found)))
    between = F.zip_with(F.split(text, CANDIDATE, -1), names, lambda part, name: F.concat(part, F.coalesce(name, F.lit(""))))
    return {"values": values, "between": between}


def candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id, number, start, value, before, after``.

    ``number`` counts from 0 in each text, ``start`` is the code point where the
    value begins. Null and empty texts have none.
    """
    found = documents.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE))
    found = found.select("doc_id", *(column.alias(name) for name, column in _cut("text").items()))
    cut = F.transform("between", lambda part: F.struct(F.length(part).alias("n"), F.right(part, F.lit(CONTEXT_CHARS)).alias("tail"), F.left(part, F.lit(CONTEXT_CHARS)).alias("head")))
    rows = found.select("doc_id", "values", cut.alias("between"))

    def places(sizes: Column) -> Column:
        """Running starts, in one pass over the sizes before each value."""
        zero = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<int>)").alias("starts"))

        def add(state: Column, size: Column) -> Column:
            start = state["end"] + size["gap"]
            return F.struct((start + size["own"]).alias("end"), F.concat(state["starts"], F.array(start)).alias("starts"))

        return F.aggregate(sizes, zero, add, lambda state: state["starts"])

    sizes = F.zip_with("values", F.slice("between", 1, F.size("values")), lambda v, b: F.struct(b["n"].alias("gap"), F.length(v).alias("own")))
    rows = rows.withColumn("starts", places(sizes))
    # A value right before belongs to the context too: it may be the name that this one is assigned to.
    earlier = F.concat(F.array(F.lit("")), F.transform("values", lambda value: F.right(value, F.lit(CONTEXT_CHARS))))
    left = F.zip_with(F.slice(earlier, 1, F.size("values")), F.slice("between", 1, F.size("values")), lambda v, b: F.right(F.concat(v, b["tail"]), F.lit(CONTEXT_CHARS)))
    zipped = F.arrays_zip("values", "starts", left.alias("left"), F.slice("between", 2, F.size("values")).alias("right"))
    out = rows.select("doc_id", F.posexplode(zipped).alias("number", "c"))
    return out.select("doc_id", "number", F.col("c.starts").alias("start"), F.col("c.values").alias("value"), F.col("c.left").alias("before"), F.col("c.right.head").alias("after"))


def measured(findings: DataFrame) -> DataFrame:
    """Add the numeric features of every finding given as ``value, before, after``; nulls count as empty."""
    filled = findings.withColumns({c: F.coalesce(c, F.lit("")) for c in ("value", "before", "after")})
    return filled.withColumns({f"f_{name}": F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in features().items()})


def starter_findings(spark: SparkSession, each: int = 150) -> DataFrame:
    """Labelled findings to begin with where nobody has reviewed any yet: ``value, before, after, label``.

    Values are checksums of row numbers, written where credentials and harmless
    look-alikes usually stand.
    """
    rows = spark.range(len(PLACES) * each, numPartitions=2).select((F.col("id") % len(PLACES)).alias("place"), F.col("id").cast("string").alias("k"))
    chosen = [F.when(F.col("place") == i, F.struct(F.expr(value).alias("value"), F.lit(before).alias("before"), F.lit(after).alias("after"), F.lit(label).alias("label"))) for i, (before, after, value, label) in enumerate(PLACES)]
    return rows.select(F.coalesce(*chosen).alias("finding")).select("finding.*")


def train(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel:
    """Fit the forest on findings ``value, before, after, label``, label 1 for true credentials."""
    steps = Steps(stages=[VectorAssembler(inputCols=[f"f_{name}" for name in features()], outputCol="features"), RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5)])
    return steps.fit(measured(findings.where("label in (0, 1)").withColumn("label", F.col("label").cast("double"))))


def scan(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """Every candidate of the whole texts with the forest's vote: ``doc_id, number, start, n_chars, value_sha256, score, secret``.

    Values themselves are not repeated in the result.
    """
    voted = model.transform(measured(candidates(documents))).withColumn("score", vector_to_array("probability")[1])
    return voted.select(
        "doc_id", "number", "start", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "score", (F.col("score") >= 0.5).alias("secret")
    )


def masked(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """``documents`` with MASK in place of every secret in ``text``; all rows and columns stay.

    Secrets are matched by a digest of the text, so missing and repeated ids do no harm.
    """
    name, digest = free_name(documents, "secrets"), free_name(documents, "digest")
    texts = documents.select(F.sha2("text", 256).alias("doc_id"), "text")
    secrets = scan(texts, model).where("secret").groupBy(F.col("doc_id").alias(digest)).agg(F.collect_set("number").alias(name))
    known = documents.withColumn(digest, F.sha2("text", 256)).join(secrets, digest, "left")
    cut = _cut("text")
    shown = F.transform(cut["values"], lambda value, i: F.when(F.array_contains(name, i), F.lit(MASK)).otherwise(value))
    parts = F.zip_with(cut["between"], shown, lambda part, value: F.concat(part, F.coalesce(value, F.lit(""))))
    return known.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(parts, ""))).select(documents.columns)
