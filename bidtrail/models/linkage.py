"""Record linkage for tracked bids that are unmatched because their amount or lot id is corrupted.

A bid with one corrupted field still matches its ledger bid on the other field and is close to it in time. Its
candidates are therefore all ledger bids within a time band that share its lot or amount. A classifier scores them.
Most unmatched bids were simply rejected by the house, so the classifier must also be able to reject every candidate.

Training data comes from the strict matches, each corrupted in one field in one of four ways. If the field is *blanked*
or *distorted*, the bid should link to its original ledger bid. If it has a *neighbouring* value, as a rejected bid
does, or is blanked and the ledger bid is *withheld*, the bid should stay unlinked.

The number of candidate pairs is quadratic in the bids per minute. Pairs are therefore scored in the task that generates
them, and only the training features and the high-probability links are materialized.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.parsing import url_lot_id
from bidtrail.functions.terms import BID_KEY
from bidtrail.functions.times import abs_diff_seconds, start_of_day
from bidtrail.models.training import FitResult, get_test_start_date, split_by_time
from bidtrail.operators.keyed import first_per_key, lookup_join, union_by_name
from bidtrail.plans.study import Study
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize

# Ledger bid types that are not placed in a browser.
UNTRACKED_BID_TYPES = ("auto", "phone", "absentee")
# Maximum number of session users embedded in a query row. Larger sessions fall back to a join.
USERS_PER_SEARCH = 16

_TRACKED_BID_COLUMNS = [*BID_KEY, "ts", "session_id", "source"]
_FEATURE_COLUMNS = [
    "log_gap",
    "same_lot",
    "session_knows_user",
    "is_unreadable",
    "similarity",
]
_SCORED_COLUMNS = [
    *_TRACKED_BID_COLUMNS,
    "garbled",
    "entry",
    "user_id",
    "true_bid_id",
    "split",
    "label",
    "link_probability",
]
_SESSION_USER_KEY = ["session_id", "user_id"]
_CORRUPTION_TYPES = ["blanked", "distorted", "neighbouring", "withheld"]
_MIN_LINK_PROBABILITY = 0.5


def fit_bid_linkage(study: Study, band_seconds: int) -> FitResult:
    """Fit the linkage model and link tracked bids missing from the ledger to unmatched ledger bids, one to one."""
    strict_matches = study.matched_bids.filter("match_type = 'strict'")
    matched_ids = study.matched_bids.filter("has_ledger_match").selectExpr(
        "ledger_bid_id", "true AS is_claimed"
    )
    trackable_bids = study.ledger_bids.filter(
        ~F.col("bid_type").isin(*UNTRACKED_BID_TYPES) | F.col("bid_type").isNull()
    )
    ledger_bids = trackable_bids.join(matched_ids, "ledger_bid_id", "left")
    session_user_counts = (
        strict_matches.dropna(subset=_SESSION_USER_KEY)
        .groupBy(_SESSION_USER_KEY)
        .agg(F.count("*").alias("shared_bids"))
    )
    session_user_counts = materialize(session_user_counts, "habits")
    sessions = materialize(_aggregate_session_users(session_user_counts), "sessions")
    split = split_by_time(F.col("true_bid_id").isNotNull(), "ts", study.settings)
    all_queries = union_by_name(
        _build_corrupted_queries(strict_matches), _build_unmatched_queries(study)
    ).withColumn("split", split)

    def build_examples(query_filter: str, ledger_filter: Column) -> DataFrame:
        queries = lookup_join(
            all_queries.filter(query_filter), sessions, ["session_id"]
        )
        pairs = _generate_candidate_pairs(
            queries, ledger_bids.filter(ledger_filter), band_seconds
        ).filter(
            "IF(true_bid_id IS NULL, is_claimed IS NULL, spoil <> 'withheld' OR entry.ledger_bid_id <> true_bid_id)"
        )
        return _build_features(pairs, session_user_counts)

    test_offset_seconds = F.unix_seconds("bid_time") - F.unix_seconds(
        start_of_day(get_test_start_date(study.settings))
    )
    train_df = build_examples(
        "split = 'train'", test_offset_seconds <= band_seconds
    ).select(*_FEATURE_COLUMNS, "label")
    train_df = materialize(train_df, "training")
    inference_df = build_examples(
        "split <> 'train'",
        (test_offset_seconds >= -band_seconds) | F.col("is_claimed").isNull(),
    )
    if train_df.select("label").distinct().count() < 2:
        return FitResult(
            _resolve_one_to_one_links(
                inference_df.withColumn("link_probability", F.lit(0.0))
            ),
            None,
            {},
        )
    classifier = LogisticRegression(regParam=0.001, tol=1e-4)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
            classifier,
        ]
    ).fit(train_df)
    scored = model.transform(inference_df).withColumn(
        "link_probability", vector_to_array("probability")[1]
    )
    scored = materialize(
        _filter_by_min_probability(scored).select(_SCORED_COLUMNS), "likely-links"
    )
    test_queries = _build_corrupted_queries(strict_matches).filter(
        split_by_time(F.lit(True), "ts", study.settings) == "test"
    )
    return FitResult(
        _resolve_one_to_one_links(scored),
        model,
        _compute_test_metrics(test_queries, scored.filter("split = 'test'")),
    )


def _build_unmatched_queries(study: Study) -> DataFrame:
    """Build two queries, one per ``garbled`` field, for each bid whose lot and amount match no ledger bid in any period.

    A lot id is flagged as unreadable unless it comes from the URL itself and exists in the ledger.
    """
    has_url_id = url_lot_id("url", study.settings.lot_id_pattern).isNotNull()
    bids = study.tracked_bids.groupBy(*_TRACKED_BID_COLUMNS).agg(
        F.max(has_url_id).alias("has_url_id")
    )
    bids = lookup_join(
        bids,
        study.sources["entered_bids"].select(*BID_KEY).distinct(),
        BID_KEY,
        "left_anti",
    )
    return lookup_join(
        bids,
        study.sources["inventory"].selectExpr("lot_id", "true AS is_known"),
        ["lot_id"],
    ).selectExpr(
        *_TRACKED_BID_COLUMNS,
        "stack(2, 'amount', amount IS NULL, 'lot_id', is_known IS NULL OR NOT has_url_id) AS (garbled, is_unreadable)",
    )


def _build_corrupted_queries(strict_matches: DataFrame) -> DataFrame:
    """Build one query per strict match, hashing its ledger id to choose the ``garbled`` field and corruption type."""

    def choose_by_hash(options: list, seed: int) -> Column:
        return F.array(*map(F.lit, options))[
            F.pmod(F.xxhash64("true_bid_id", F.lit(seed)), F.lit(len(options)))
        ]

    def corrupt_column(name: str) -> Column:
        value = F.col(name)
        corruption_type = F.col("spoil")
        # Simulate a flipped sign, a dropped decimal point or a truncated last digit.
        distorted = choose_by_hash(
            [
                *(F.try_multiply(value, F.lit(n)) for n in (-1, 100)),
                F.expr(f"{name} DIV 10"),
            ],
            2,
        )
        return (
            F.when(F.col("garbled") != name, value)
            .when(corruption_type == "distorted", distorted)
            .when(corruption_type == "neighbouring", F.try_add(value, F.lit(1)))
        )

    return (
        strict_matches.selectExpr(
            *_TRACKED_BID_COLUMNS,
            "ledger_bid_id AS true_bid_id",
            "user_id AS true_user_id",
        )
        .withColumns(
            {
                "garbled": choose_by_hash(BID_KEY, 0),
                "spoil": choose_by_hash(_CORRUPTION_TYPES, 1),
            }
        )
        .withColumns({name: corrupt_column(name) for name in BID_KEY})
        .withColumn("is_unreadable", F.col("spoil").isin("blanked", "withheld"))
        .withColumn("has_partner", F.col("spoil").isin("blanked", "distorted"))
    )


def _generate_candidate_pairs(
    queries: DataFrame, ledger_bids: DataFrame, band_seconds: int
) -> DataFrame:
    """Pair each query with every ledger ``entry`` within ``band_seconds`` that matches on the uncorrupted field.

    The join key includes a time bucket, so bids far apart are never compared, however many share a lot or an amount.
    """
    bucket_width = 2 * band_seconds + 1
    epoch_seconds = F.unix_seconds("ts")
    time_buckets = F.sequence(
        F.floor((epoch_seconds - band_seconds) / bucket_width),
        F.floor((epoch_seconds + band_seconds) / bucket_width),
    )
    ledger_entries = ledger_bids.selectExpr(
        "struct(ledger_bid_id, user_id, lot_id, amount, bid_time) AS entry",
        "is_claimed",
        f"floor(unix_seconds(bid_time) / {bucket_width}) AS slot",
        "stack(2, 'amount', lot_id, 'lot_id', amount) AS (garbled, intact)",
    )
    return (
        queries.withColumn("intact", F.expr("IF(garbled = 'amount', lot_id, amount)"))
        .withColumn("slot", F.explode(time_buckets))
        .join(ledger_entries, ["garbled", "intact", "slot"])
        .filter(abs_diff_seconds("ts", "entry.bid_time") <= band_seconds)
    )


def _aggregate_session_users(session_user_counts: DataFrame) -> DataFrame:
    """Build a ``bids_by_user`` map per session, or flag it ``is_busy`` if it has over ``USERS_PER_SEARCH`` users."""
    row_number = F.row_number().over(
        Window.partitionBy("session_id").orderBy("user_id")
    )
    exceeds_user_limit = F.count("*") > USERS_PER_SEARCH
    bids_by_user = F.map_from_entries(
        F.collect_list(F.struct("user_id", "shared_bids"))
    )
    return (
        session_user_counts.withColumn("place", row_number)
        .filter(F.col("place") <= USERS_PER_SEARCH + 1)
        .groupBy("session_id")
        .agg(
            exceeds_user_limit.alias("is_busy"),
            F.when(~exceeds_user_limit, bids_by_user).alias("bids_by_user"),
        )
    )


def _build_features(pairs: DataFrame, session_user_counts: DataFrame) -> DataFrame:
    # Exclude the query's own strict match from the count to avoid label leakage.
    other_shared_bids = F.expr(
        "zeroifnull(shared_bids) - int(user_id <=> true_user_id)"
    )
    gap_seconds = F.abs(F.unix_micros("ts") - F.unix_micros("entry.bid_time")) / 1e6
    same_lot = F.col("garbled") == "amount"
    similarity = F.when(same_lot, _truncation_similarity("amount")).otherwise(
        _truncation_similarity("lot_id")
    )
    pairs = pairs.withColumn("user_id", F.col("entry.user_id"))
    small_session_pairs = pairs.filter("is_busy IS NOT TRUE").withColumn(
        "shared_bids", F.try_element_at("bids_by_user", "user_id")
    )
    return small_session_pairs.unionByName(
        lookup_join(pairs.filter("is_busy"), session_user_counts, _SESSION_USER_KEY)
    ).withColumns(
        {
            "log_gap": F.log1p(gap_seconds),
            "same_lot": same_lot,
            "session_knows_user": other_shared_bids > 0,
            "similarity": F.when(F.col("is_unreadable"), 0.0).otherwise(similarity),
            "label": F.expr(
                "double(has_partner AND entry.ledger_bid_id = true_bid_id)"
            ),
        }
    )


def _truncation_similarity(name: str) -> Column:
    """Return the fraction of digits retained if one value is a prefix of the other, else 0 (e.g. 161 and 160)."""
    tracked_digits, ledger_digits = (
        F.ltrim(F.col(column).cast("string"), F.lit("-"))
        for column in (name, f"entry.{name}")
    )
    lengths = F.length(tracked_digits), F.length(ledger_digits)
    is_prefix = tracked_digits.startswith(ledger_digits) | ledger_digits.startswith(
        tracked_digits
    )
    return F.when(is_prefix, F.least(*lengths) / F.greatest(*lengths)).otherwise(0.0)


def _filter_by_min_probability(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("link_probability") >= _MIN_LINK_PROBABILITY)


def _select_best_per_key(scored: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(
        _filter_by_min_probability(scored),
        keys,
        [F.desc("link_probability"), "entry.ledger_bid_id", *_TRACKED_BID_COLUMNS],
    )


def _resolve_one_to_one_links(scored: DataFrame) -> DataFrame:
    """Select the most probable ledger bid per unmatched bid, then keep the most probable link per ledger bid."""
    best_candidates = _select_best_per_key(
        scored.filter("split = 'unlabelled'"), _TRACKED_BID_COLUMNS
    )
    return _select_best_per_key(best_candidates, ["entry.ledger_bid_id"]).select(
        *_TRACKED_BID_COLUMNS,
        "garbled",
        "entry.ledger_bid_id",
        "user_id",
        F.col("entry.lot_id").alias("ledger_lot_id"),
        F.col("entry.amount").alias("ledger_amount"),
        abs_diff_seconds("ts", "entry.bid_time").alias("gap_seconds"),
        "link_probability",
    )


def _compute_test_metrics(
    queries: DataFrame, scored: DataFrame
) -> dict[str, float | None]:
    """Compute precision and recall on the test queries. Half have no true match, so their links are false positives."""
    num_queries, num_matchable = queries.selectExpr(
        "count(*)", "count_if(has_partner)"
    ).first()
    num_predicted, num_correct = (
        _select_best_per_key(scored, ["true_bid_id"])
        .selectExpr("count(*)", "count_if(label = 1)")
        .first()
    )
    return {
        "test_rows": num_queries,
        "test_rows_without_partner": num_queries - num_matchable,
        "precision": num_correct / num_predicted if num_predicted else None,
        "recall": num_correct / num_matchable if num_matchable else None,
    }
