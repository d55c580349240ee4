"""Deduplicate misspelled and reformatted variants of each customer's addresses.

1. Normalization: remove delivery notes, commas and irregular whitespace, and correct words that are
   one typo away from a much more frequent word. The last word is skipped as it may be a small town.
2. Ranking: variants whose words are frequent across the ledger outrank those with a rare word,
   however often the customer repeats the typo. Ties are broken by the number of sales and how
   common the variant's number lengths are.
3. Blocking: bucket each customer's variants by same digits and a shared word, or by same letters
   and all but one digit. Each is compared only with its buckets' top-ranked variants, avoiding an
   all-pairs comparison.
4. Clustering: group linked duplicates transitively and use the top-ranked variant as canonical.

Different numbers, a different street or city, or any persistent change indicate that the customer
moved, so those addresses are not merged.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import trim_cell
from tillbook.operators.components import find_chain_roots
from tillbook.operators.joins import join_aggregated
from tillbook.operators.nesting import collect_ordered_list
from tillbook.operators.ordering import number_rows, number_rows_within_groups
from tillbook.session import materialize

MAX_LETTER_EDITS = 2
# Require this many letters per allowed edit to avoid false matches between short addresses.
LETTERS_PER_EDIT = 5
# A correction must be at least this many times as frequent as the word it replaces.
CORRECTION_RATIO = 100

_LATIN = [chr(code) for code in range(0xC0, 0x180)]
_ACCENTED_CHARS = "".join(_LATIN)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN
)


def normalize_address(address: Column) -> Column:
    """Normalize whitespace and remove commas and notes before the first clause with a number."""
    without_notes = F.regexp_replace(address, r"\A[^0-9]*;(?=[^;]*[0-9])", "")
    separator_pattern = r"[\p{IsWhite_Space},]+|(?<=[0-9])(?=\p{Lu}\p{Ll})|(?<=\p{Ll}[\p{Ll}.])(?=[0-9])"
    return F.trim(F.regexp_replace(without_notes, separator_pattern, " "))


def _normalize_letters(text: Column) -> Column:
    """Lowercase the text, strip accents and remove non-letter characters."""
    return F.regexp_replace(
        F.translate(F.lower(text), _ACCENTED_CHARS, _UNACCENTED_CHARS), r"\P{L}+", ""
    )


def _single_deletion_hashes(col_name: str) -> Column:
    """Return distinct hashes of a string and all of its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(col_name) + 1)
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(col_name, F.lit(""), pos, 1))
    )
    return F.array_distinct(hashes)


def _is_typo(left: Column, right: Column) -> Column:
    """Check for an inserted, deleted or transposed character. Substitutions do not count."""
    edits = F.levenshtein(left, right, 2)
    same_characters = F.sort_array(F.split(left, "")) == F.sort_array(
        F.split(right, "")
    )
    return ((edits == 1) & (F.length(left) != F.length(right))) | (
        (edits == 2) & same_characters
    )


def _aggregate_spellings(ledger_rows: DataFrame) -> DataFrame:
    normalized = ledger_rows.select(
        "seq",
        "transaction_id",
        F.lower(trim_cell(F.col("customer_email"))).alias("customer_email"),
        trim_cell(F.col("customer_address")).alias("customer_address"),
    )
    return (
        normalized.filter(
            (F.col("customer_email") != "") & (F.col("customer_address") != "")
        )
        .groupBy("customer_email", "customer_address")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("sales"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn("variant", normalize_address(F.col("customer_address")))
    )


def _find_word_corrections(words: DataFrame) -> DataFrame:
    """Map each rare `word` that is a typo or case variant of a frequent word to its `fix`."""
    vocabulary = words.groupBy("word").agg(F.count("*").alias("uses"))
    deletion_index = vocabulary.withColumn("folded", F.lower("word")).select(
        F.struct("uses", "word", "folded").alias("own"),
        F.explode(_single_deletion_hashes("folded")).alias("stem"),
    )
    top_words = deletion_index.groupBy("stem").agg(F.max("own").alias("best"))
    current, best = F.col("own"), F.col("best")
    is_similar = (current["folded"] == best["folded"]) | _is_typo(
        current["folded"], best["folded"]
    )
    return (
        join_aggregated(
            deletion_index,
            top_words.filter(best["uses"] >= CORRECTION_RATIO),
            "stem",
            how="inner",
        )
        .filter((best["uses"] >= CORRECTION_RATIO * current["uses"]) & is_similar)
        .groupBy(current["word"].alias("word"))
        .agg(F.max("best")["word"].alias("fix"))
    )


def _correct_spellings(spellings: DataFrame) -> DataFrame:
    """Apply word-level spelling corrections to the `variant` column."""
    tokens = F.split("variant", " ")
    words = spellings.select(
        "first_seq", F.size(tokens).alias("size"), F.posexplode(tokens)
    )
    is_correctable = (F.col("pos") < F.col("size") - 1) & ~F.col("col").rlike("[0-9]")
    words = words.withColumn("word", F.when(is_correctable, F.col("col")))
    corrected = (
        join_aggregated(
            words, _find_word_corrections(words.dropna(subset="word")), "word"
        )
        .groupBy("first_seq")
        .agg(
            F.array_join(
                collect_ordered_list("pos", F.coalesce("fix", "col")), " "
            ).alias("variant")
        )
    )
    return spellings.drop("variant").join(corrected, "first_seq")


def _with_usage_count(df: DataFrame, col_name: str) -> DataFrame:
    return join_aggregated(
        df, df.groupBy(col_name).agg(F.count("*").alias("uses")), col_name
    )


def _rank_variants(spellings: DataFrame) -> DataFrame:
    """Return one row per customer and variant, where a lower `rank` is more likely correct."""
    variants = spellings.groupBy("customer_email", "variant").agg(
        F.sum("sales").alias("sales"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    words = F.explode(F.regexp_extract_all("variant", F.lit("[^ 0-9]+"), 0)).alias(
        "word"
    )
    word_frequencies = (
        _with_usage_count(variants.select("first_seq", words), "word")
        .groupBy("first_seq")
        .agg(F.sort_array(F.collect_list("uses")).alias("rarest_first"))
    )
    number_format = F.regexp_replace(
        F.regexp_replace("variant", "[^0-9]+", " "), "[0-9]", "9"
    )
    scored = _with_usage_count(variants.withColumn("shape", number_format), "shape")
    sort_order = [
        F.desc("rarest_first"),
        F.desc(F.col("sales") * F.log1p("uses")),
        "first_seq",
    ]
    return number_rows(
        scored.join(word_frequencies, "first_seq", "left"), sort_order, "rank"
    )


def _extract_numbers(text: Column) -> Column:
    """Extract the numbers in an address, ignoring spaces since a stray space is a common typo."""
    return F.regexp_extract_all(F.replace(text, F.lit(" ")), F.lit("[0-9]+"), 0)


def _is_near_duplicate(left: Column, right: Column) -> Column:
    """Check if two variants differ only in formatting, a few letters or a typo in one number.

    If both have multiple sales and their usage periods do not overlap, any difference beyond
    formatting is treated as a change of address.
    """
    # With a threshold, Levenshtein runs in linear time and returns -1 when it is exceeded.
    edits = F.levenshtein(left["letters"], right["letters"], MAX_LETTER_EDITS)
    allowed_edits = F.length(right["letters"]) / LETTERS_PER_EDIT
    left_nums = left["numbers"]
    right_nums = right["numbers"]
    is_fuzzy_match = (left_nums == right_nums) & edits.between(0, allowed_edits)
    num_changed = F.greatest(
        F.size(F.array_except(left_nums, right_nums)),
        F.size(F.array_except(right_nums, left_nums)),
    )
    has_number_typo = (
        (edits == 0) & (num_changed == 1) & _is_typo(left["digits"], right["digits"])
    )
    is_sequential = (left["first_seq"] > right["last_seq"]) | (
        right["first_seq"] > left["last_seq"]
    )
    has_moved = is_sequential & (left["sales"] > 1) & (right["sales"] > 1)
    return (is_fuzzy_match & (edits == 0)) | (
        (is_fuzzy_match | has_number_typo) & ~has_moved
    )


def _link_duplicate_variants(variants: DataFrame) -> DataFrame:
    """Map the rank of each duplicate variant to the rank of its best-ranked match."""
    multi_variant_customers = (
        variants.groupBy("customer_email").count().filter(F.col("count") > 1)
    )
    candidates = join_aggregated(
        variants, multi_variant_customers, "customer_email", how="left_semi"
    ).withColumns(
        {
            "letters": _normalize_letters(F.col("variant")),
            "digits": F.regexp_replace("variant", "[^0-9]", ""),
        }
    )
    letter_buckets = F.transform(
        _single_deletion_hashes("digits"),
        lambda digits_hash: F.xxhash64("customer_email", "letters", digits_hash),
    )
    digit_buckets = F.transform(
        F.split("variant", " "),
        lambda word: F.xxhash64("customer_email", "digits", word),
    )
    match_cols = (
        "customer_email",
        "rank",
        "letters",
        "digits",
        "sales",
        "first_seq",
        "last_seq",
    )
    blocking_index = candidates.select(
        F.struct(
            *match_cols, _extract_numbers(F.col("variant")).alias("numbers")
        ).alias("own"),
        F.explode(F.array_union(letter_buckets, digit_buckets)).alias("bucket"),
    )
    top_variants = blocking_index.groupBy("bucket").agg(
        F.min_by("own", "own.rank").alias("best")
    )
    current, best = F.col("own"), F.col("best")
    is_candidate_pair = (current["rank"] != best["rank"]) & (
        current["customer_email"] == best["customer_email"]
    )
    pairs = join_aggregated(blocking_index, top_variants, "bucket", how="inner").filter(
        is_candidate_pair & _is_near_duplicate(current, best)
    )
    return pairs.groupBy(current["rank"]).agg(F.min(best["rank"]))


def clean_addresses(ledger_rows: DataFrame) -> DataFrame:
    """Map each address spelling in a customer's ledger rows to a canonical `clean_address`.

    Customers are identified by lowercased email. Rows without an email or address are dropped.
    `address_no` numbers each customer's deduplicated addresses in order of first use.
    """
    spellings = materialize(
        _correct_spellings(materialize(_aggregate_spellings(ledger_rows)))
    )
    variants = _rank_variants(spellings)
    roots = find_chain_roots(_link_duplicate_variants(variants)).withColumnRenamed(
        "node", "rank"
    )
    clustered = variants.join(roots, "rank", "left").withColumn(
        "root", F.coalesce("root", "rank")
    )
    addresses = clustered.groupBy("customer_email", "root").agg(
        F.min_by("variant", "rank").alias("clean_address"),
        F.min("first_seq").alias("since"),
    )
    numbered = number_rows_within_groups(
        addresses, "customer_email", ["since"], "address_no"
    )
    mapping = join_aggregated(
        clustered.select("customer_email", "variant", "root"),
        numbered.drop("customer_email"),
        "root",
    )
    join_key = F.struct("customer_email", "variant").alias("spelling")
    return join_aggregated(
        spellings.select("*", join_key),
        mapping.select(join_key, "clean_address", "address_no"),
        "spelling",
    ).select(
        "customer_email",
        "customer_address",
        "clean_address",
        "address_no",
        (F.col("customer_address") != F.col("clean_address")).alias("is_corrected"),
        "row_count",
        "first_seq",
    )
