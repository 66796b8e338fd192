"""Message-corpus reports (``sms_messages``): tokens, TF-IDF, spam classifier.

The corpus is labelled ham or spam.  Labels are normalised (trimmed,
lower-cased) and rows without a usable label or text are set aside by the
ingest job; token and vocabulary reports cover every message with text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.columns import text_length
from larkspur.functions.text import ENGLISH_STOP_WORDS, normalised_label
from larkspur.models.classification import binary_outcomes
from larkspur.models.text import (
    content_token_rows,
    feature_entries,
    fit_text_classifier,
    score_texts,
    term_counts,
    term_weights,
    token_rows,
    vocabulary,
)
from larkspur.models.tuning import compare_penalties
from larkspur.operators.split import split_label, train_test_split
from larkspur.session import (
    input_fingerprint,
    job_folder,
    latest_run,
    materialized,
    run_folder,
    table_path,
)
from larkspur.sources.csv import read_delimited_headerless, write_csv_headerless
from larkspur.sources.ingest import valid_messages
from larkspur.sources.tables import read_table

SPLIT_SEED = 12345
TEST_FRACTION = 0.2


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sms_messages")


def valid_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with a ham/spam label (normalised) and non-null text."""
    return valid_messages(messages(spark, base_dir))[0].select("msg_id", "label", "text")


def message_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, mean and largest character length per label."""
    corpus = valid_corpus(spark, base_dir).withColumn("_len", text_length("text"))
    return corpus.groupBy("label").agg(
        F.count(F.lit(1)).alias("message_count"), F.avg("_len").alias("avg_length"),
        F.max("_len").cast("int").alias("max_length"))


MESSAGE_LENGTH_BY_LABEL_SQL = """
SELECT lower(trim(label)) AS label, CAST(count(*) AS BIGINT) AS message_count,
       avg(length(text)) AS avg_length, CAST(max(length(text)) AS INTEGER) AS max_length
FROM sms_messages
WHERE lower(trim(label)) IN ('ham', 'spam') AND text IS NOT NULL
GROUP BY 1
"""


# Lower bounds (characters) of the length bands in spam_rate_by_length_band.
LENGTH_BANDS = [0, 50, 100, 150, 200]


def spam_rate_by_length_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, spam messages and spam share per character-length band.

    Bands start at 0, 50, 100, 150 and 200 characters; the last is open.
    It shows how much the length feature of the spam model carries.
    """
    corpus = valid_corpus(spark, base_dir)
    n = text_length("text")
    band = F.lit(LENGTH_BANDS[-1])
    for lo in reversed(LENGTH_BANDS[:-1]):
        nxt = LENGTH_BANDS[LENGTH_BANDS.index(lo) + 1]
        band = F.when(n < F.lit(nxt), F.lit(lo)).otherwise(band)
    counts = corpus.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(F.col("label") == "spam").alias("spam_count"))
    return counts.withColumn("spam_rate", F.col("spam_count") / F.col("message_count"))


SPAM_RATE_BY_LENGTH_BAND_SQL = """
SELECT band_start, CAST(count(*) AS BIGINT) AS message_count,
       CAST(count(*) FILTER (WHERE label = 'spam') AS BIGINT) AS spam_count,
       count(*) FILTER (WHERE label = 'spam') / count(*) AS spam_rate
FROM (SELECT lower(trim(label)) AS label,
             CASE WHEN length(text) < 50 THEN 0 WHEN length(text) < 100 THEN 50
                  WHEN length(text) < 150 THEN 100 WHEN length(text) < 200 THEN 150
                  ELSE 200 END AS band_start
      FROM sms_messages
      WHERE lower(trim(label)) IN ('ham', 'spam') AND text IS NOT NULL)
GROUP BY band_start
"""


def message_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, position, token)``: lower-case whitespace tokens of every text."""
    return token_rows(messages(spark, base_dir), "msg_id", "text")


def message_content_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message tokens without English stop words, original positions kept."""
    return content_token_rows(messages(spark, base_dir), "msg_id", "text")


def _doc_count(spark: SparkSession, base_dir: str) -> int:
    return messages(spark, base_dir).where(F.col("text").isNotNull()).count()


def _per_doc(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, term, term_count)`` of all messages, written once per corpus version.

    The vocabulary, the weights, the feature entries and the top terms are
    all built from it; writing it once means the corpus is tokenised and
    shuffled by (message, term) once for all of them.
    """
    source = input_fingerprint(spark, table_path(base_dir, "sms_messages"))
    folder = f"{job_folder(spark, 'message_term_counts', source)}/counts"
    return materialized(
        spark, folder, lambda: term_counts(message_content_tokens(spark, base_dir), "msg_id"))


def corpus_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every content term with corpus count, document count and idf.

    Written once per corpus version, for the reports that join it by term.
    """
    source = input_fingerprint(spark, table_path(base_dir, "sms_messages"))
    folder = f"{job_folder(spark, 'message_term_counts', source)}/vocabulary"
    return materialized(
        spark, folder, lambda: vocabulary(_per_doc(spark, base_dir), _doc_count(spark, base_dir)))


def message_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, term, term_count, weight)`` for every term of every message."""
    return term_weights(_per_doc(spark, base_dir), corpus_vocabulary(spark, base_dir), "msg_id")


def message_feature_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero entries of each message's feature vector, named by term or length."""
    weights = message_term_weights(spark, base_dir)
    return feature_entries(weights, messages(spark, base_dir), "msg_id", "text")


def tfidf_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, width (vocabulary + 1), non-zero cells and share of zero cells."""
    rows = _doc_count(spark, base_dir)
    vocab = corpus_vocabulary(spark, base_dir)
    width = vocab.count() + 1
    # A term fills a cell for each document that has it; a text that is not empty fills the length.
    terms = vocab.where(F.col("idf") != 0).agg(F.coalesce(F.sum("doc_count"), F.lit(0))).first()[0]
    nonzeros = terms + messages(spark, base_dir).where(F.length("text") > 0).count()
    cells = rows * width
    sparsity = 1.0 - nonzeros / cells if cells else None
    return spark.createDataFrame([(rows, width, nonzeros, sparsity)],
                                 "row_count bigint, width bigint, nonzeros bigint, sparsity double")


def top_terms_by_label(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` terms with the largest total TF-IDF weight per label.

    ``row_number() <= n`` per label is planned with a partial group limit
    before the shuffle, so only the top terms of each partition move.
    """
    corpus = valid_corpus(spark, base_dir)
    per_doc = _per_doc(spark, base_dir)
    counts = (per_doc.where(F.col("term") != F.lit(""))
              .join(corpus.select("msg_id", "label"), "msg_id").groupBy("label", "term")
              .agg(F.sum("term_count").alias("term_count"), F.count(F.lit(1)).alias("message_count")))
    # Weights come last, once for each label and term, so equal totals stay equal.
    idf = corpus_vocabulary(spark, base_dir).select("term", "idf")
    totals = counts.join(idf, "term").withColumn("total_weight", F.col("term_count") * F.col("idf"))
    order = Window.partitionBy("label").orderBy(F.desc("total_weight"), F.asc("term"))
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "label", "rank", "term", "total_weight", "message_count")


def repeated_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts found in two or more rows, their copies, first id and label count."""
    texts = messages(spark, base_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return texts.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"), F.min("msg_id").alias("first_msg_id"),
        F.count_distinct(normalised_label("label")).alias("label_count")) \
        .where(F.col("copies") >= 2)


REPEATED_MESSAGES_SQL = """
SELECT text, CAST(count(*) AS BIGINT) AS copies, min(msg_id) AS first_msg_id,
       CAST(count(DISTINCT lower(trim(label))) AS BIGINT) AS label_count
FROM sms_messages WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING count(*) >= 2
"""


def message_link_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web hosts that messages advertise, with the share of spam among those messages.

    A host is a run of ASCII letters, digits, hyphens and dots that begins
    with ``www.`` and a letter or digit, in lower case, without dots at its
    end.  A message counts once for each host that it names.
    """
    runs = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9.-])([Ww]{3}\.[A-Za-z0-9][A-Za-z0-9.-]*)"), 1)
    hosts = F.array_distinct(F.transform(runs, lambda r: F.rtrim(F.lower(r), F.lit("."))))
    named = valid_corpus(spark, base_dir).distinct().select("msg_id", "label", "text", F.explode(hosts).alias("host"))
    return named.groupBy("host").agg(
        F.count(F.lit(1)).alias("message_count"), F.count_if(F.col("label") == "spam").alias("spam_count"),
        F.count_distinct("text").alias("text_count"), F.min("msg_id").alias("first_msg_id")) \
        .select("host", "message_count", "spam_count",
                (F.col("spam_count") / F.col("message_count")).alias("spam_share"), "text_count", "first_msg_id")


MESSAGE_LINK_HOSTS_SQL = r"""
WITH valid AS (SELECT DISTINCT msg_id, lower(trim(label)) AS label, text FROM sms_messages
               WHERE lower(trim(label)) IN ('ham', 'spam') AND text IS NOT NULL),
runs AS (SELECT *, unnest(regexp_extract_all(text, '[A-Za-z0-9.-]+')) AS run FROM valid),
named AS (SELECT DISTINCT msg_id, label, text, rtrim(lower(run), '.') AS host FROM runs
          WHERE regexp_matches(run, '^[Ww][Ww][Ww]\.[A-Za-z0-9]'))
SELECT host, CAST(count(*) AS BIGINT) AS message_count,
       CAST(count(*) FILTER (WHERE label = 'spam') AS BIGINT) AS spam_count,
       count(*) FILTER (WHERE label = 'spam') / count(*) AS spam_share,
       CAST(count(DISTINCT text) AS BIGINT) AS text_count, min(msg_id) AS first_msg_id
FROM named GROUP BY host
"""


def train_test_assignment(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED,
                          test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``train`` or ``test`` per message from a hash of (seed, msg_id)."""
    return messages(spark, base_dir).select(
        "msg_id", split_label("msg_id", seed, test_fraction).alias("split"))


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT msg_id,
       CASE WHEN CAST(('0x' || substr(md5('12345:' || CAST(msg_id AS VARCHAR)), 1, 8))
                      AS BIGINT) % 10000 < 2000 THEN 'test' ELSE 'train' END AS split
FROM sms_messages
"""


def _classifier_job(spark: SparkSession, base_dir: str) -> tuple[str, ...]:
    """Job and inputs of the spam model; the corpus is identified by its files."""
    source = input_fingerprint(spark, table_path(base_dir, "sms_messages"))
    return "spam_classifier", source, str(SPLIT_SEED)


def classifier_folder(spark: SparkSession, base_dir: str) -> str:
    """The folder with the newest spam model for this corpus, which is trained if there is none."""
    job = _classifier_job(spark, base_dir)
    if latest_run(spark, "report", *job) is None:
        spam_classifier(spark, base_dir)
    return latest_run(spark, "report", *job)


def spam_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the TF-IDF + length spam model (80/20).

    Vocabulary, idf and model are learned from training rows only; the fitted
    pipeline and the test predictions are written to the job folder, where
    the streaming scorer picks the model up.
    """
    corpus = valid_corpus(spark, base_dir).withColumn(
        "is_spam", (F.col("label") == F.lit("spam")).cast("double"))
    train, test = train_test_split(corpus, "msg_id", SPLIT_SEED, TEST_FRACTION)
    fitted = fit_text_classifier(train, "msg_id", "text", "is_spam")
    folder = run_folder(spark, *_classifier_job(spark, base_dir))
    fitted.model.save(f"{folder}/model")
    scored = score_texts(fitted.model, test, "text").withColumn(
        "predicted_spam", F.col("probability") > F.lit(0.5))
    scored.select("msg_id", "label", "probability", "predicted_spam") \
        .write.parquet(f"{folder}/test_predictions")
    preds = spark.read.parquet(f"{folder}/test_predictions")
    report = binary_outcomes(preds, F.col("label") == F.lit("spam"), F.col("predicted_spam"),
                             ("true_spam", "false_spam", "missed_spam", "true_ham"))
    report.write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


PENALTIES = [0.001, 0.01, 0.1, 1.0]


def spam_model_tuning(spark: SparkSession, base_dir: str, penalties: Sequence[float] = PENALTIES,
                      folds: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Cross-validated accuracy and log loss of the spam model for each penalty, and which one is chosen.

    The penalty with the lowest log loss is chosen, the larger one of equals.
    The model is then learned from all valid messages with it and written to
    the run folder, beside the report.  Fewer than two folds with messages
    give no rows and no model.
    """
    corpus = valid_corpus(spark, base_dir).distinct().withColumn(
        "is_spam", (F.col("label") == F.lit("spam")).cast("double"))
    folder = run_folder(spark, "spam_model_tuning", input_fingerprint(spark, table_path(base_dir, "sms_messages")))
    corpus.write.parquet(f"{folder}/corpus")
    corpus = spark.read.parquet(f"{folder}/corpus")
    found = compare_penalties(corpus, "msg_id", "text", "is_spam", penalties, folds, seed)
    chosen = min(found, key=lambda row: (row[3], -row[0]))[0] if found else None
    if found:
        fit_text_classifier(corpus, "msg_id", "text", "is_spam", penalty=chosen).model.save(f"{folder}/model")
    report = spark.createDataFrame(
        [(*row, row[0] == chosen) for row in found],
        "penalty double, scored_messages bigint, accuracy double, log_loss double, chosen boolean")
    report.coalesce(1).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


# Text standing for null in the written corpus, so empty texts stay empty.
NULL_MARKER = "\\N"

TSV_SCHEMA = T.StructType([T.StructField("label", T.StringType()),
                           T.StructField("text", T.StringType())])


def tsv_corpus_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as headerless tab-separated text and read it back.

    Texts with tabs, quotes or line breaks are quoted by the writer; the
    reader parses quoted line breaks (``multiLine``), one file per task.
    Nulls are written as ``\\N``, so empty texts come back empty.
    """
    folder = f"{run_folder(spark, 'tsv_corpus_read', base_dir)}/tsv"
    write_csv_headerless(messages(spark, base_dir).select("label", "text"), folder, sep="\t",
                         null_marker=NULL_MARKER)
    return read_delimited_headerless(spark, folder, TSV_SCHEMA.fieldNames(), sep="\t",
                                     schema=TSV_SCHEMA, multiline=True, null_marker=NULL_MARKER)


_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Tokens as the tokenizer makes them: lower-case, split at each ASCII
# whitespace character, trailing whitespace removed first.
_TOKENS_SQL = r"""
WITH docs AS (SELECT msg_id, text, lower(text) AS t FROM sms_messages WHERE text IS NOT NULL),
arrays AS (
  SELECT msg_id, CASE
           WHEN t = '' THEN ['']
           WHEN regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
           ELSE regexp_split_to_array(regexp_replace(t, '[ \t\n\x0B\f\r]+$', ''),
                                      '[ \t\n\x0B\f\r]') END AS arr
  FROM docs)
SELECT msg_id, CAST(unnest(range(len(arr))) AS INTEGER) AS position, unnest(arr) AS token
FROM arrays
"""

MESSAGE_TOKENS_SQL = _TOKENS_SQL

MESSAGE_CONTENT_TOKENS_SQL = (
    "SELECT * FROM (" + _TOKENS_SQL + ") WHERE lower(token) NOT IN (" + _STOP_LIST + ")")

_PER_DOC_SQL = ("SELECT msg_id, token AS term, CAST(count(*) AS BIGINT) AS term_count FROM ("
                + MESSAGE_CONTENT_TOKENS_SQL + ") GROUP BY msg_id, token")

_N_DOCS_SQL = "(SELECT count(*) FROM sms_messages WHERE text IS NOT NULL)"

CORPUS_VOCABULARY_SQL = (
    "SELECT term, CAST(sum(term_count) AS BIGINT) AS term_count, "
    "CAST(count(*) AS BIGINT) AS doc_count, "
    "ln((" + _N_DOCS_SQL + " + 1.0) / (count(*) + 1.0)) AS idf FROM ("
    + _PER_DOC_SQL + ") GROUP BY term")

MESSAGE_TERM_WEIGHTS_SQL = (
    "SELECT p.msg_id, p.term, p.term_count, p.term_count * v.idf AS weight FROM ("
    + _PER_DOC_SQL + ") p JOIN (" + CORPUS_VOCABULARY_SQL + ") v USING (term)")

MESSAGE_FEATURE_ENTRIES_SQL = (
    "SELECT msg_id, term AS feature, weight AS value FROM (" + MESSAGE_TERM_WEIGHTS_SQL
    + ") WHERE weight <> 0 UNION ALL "
    "SELECT msg_id, '__length__' AS feature, CAST(length(text) AS DOUBLE) AS value "
    "FROM sms_messages WHERE text IS NOT NULL AND length(text) > 0")

TFIDF_SPARSITY_SQL = (
    "SELECT CAST(r AS BIGINT) AS row_count, CAST(w AS BIGINT) AS width, "
    "CAST(z AS BIGINT) AS nonzeros, 1 - z / (r * w) AS sparsity FROM ("
    "SELECT " + _N_DOCS_SQL + " AS r, (SELECT count(*) + 1 FROM (" + CORPUS_VOCABULARY_SQL
    + ")) AS w, (SELECT count(*) FROM (" + MESSAGE_FEATURE_ENTRIES_SQL + ")) AS z)")


TOP_TERMS_BY_LABEL_SQL = (
    "SELECT label, CAST(rank AS INTEGER) AS rank, term, total_weight, message_count FROM ("
    "SELECT label, term, total_weight, message_count, row_number() OVER ("
    "PARTITION BY label ORDER BY total_weight DESC, term) AS rank FROM ("
    "SELECT lower(trim(m.label)) AS label, w.term, sum(w.weight) AS total_weight, "
    "CAST(count(*) AS BIGINT) AS message_count FROM (" + MESSAGE_TERM_WEIGHTS_SQL + ") w "
    "JOIN sms_messages m USING (msg_id) "
    "WHERE lower(trim(m.label)) IN ('ham', 'spam') AND m.text IS NOT NULL AND w.term <> '' "
    "GROUP BY 1, 2)) WHERE rank <= 10")

TSV_CORPUS_READ_SQL = "SELECT label, text FROM sms_messages"


# Report functions of this module, by name.
REPORTS = [
    "message_length_by_label",
    "spam_rate_by_length_band",
    "message_tokens",
    "message_content_tokens",
    "corpus_vocabulary",
    "message_term_weights",
    "message_feature_entries",
    "tfidf_sparsity",
    "top_terms_by_label",
    "repeated_messages",
    "message_link_hosts",
    "train_test_assignment",
    "spam_classifier",
    "spam_model_tuning",
    "tsv_corpus_read",
]
