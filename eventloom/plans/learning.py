"""Jobs that train and evaluate models using a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    log,
    log1p,
    stddev_pop,
    struct,
    timestamp_millis,
    to_json,
)

from eventloom.catalog import job
from eventloom.functions.text import equals_ignore_case
from eventloom.operators.envelopes import EVENT_ORDER, RECORD_KEY, keyed
from eventloom.operators.latest import last_per_key
from eventloom.operators.sequences import Sequences, following, previous
from eventloom.operators.skew import lookup_join
from eventloom.operators.timelines import with_start_distance
from eventloom.plans.processes import get_first_starts, build_transitions
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_events
from eventloom.workspace import materialize

TRAIN_UNTIL = datetime(2025, 4, 2, tzinfo=UTC)

# Columns used to match an event without a process id to other events of the same process.
MATCH_KEYS = {
    "same_event": ("event_id",),
    "same_key_and_amount": ("msg_key", "amount"),
    "same_key_and_channel": ("msg_key", "channel"),
    "same_key": ("msg_key",),
    "same_amount": ("amount",),
}


@job
def learn_join_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    train_until: datetime = TRAIN_UNTIL,
    min_train_count: int = 5,
) -> DataFrame:
    """Estimate a join window per event name and report its coverage on the test set.

    The time to the nearest start event is modelled as log-normal, with the window set two standard
    deviations above the mean in log space. The windows are written to the ``join_windows`` table.
    """
    distances = materialize(
        with_start_distance(keyed(read_events(spark, data_dir, settings), "event_name"))
        .where("event_name IS NOT NULL AND distance_ms IS NOT NULL")
        .withColumn("seconds", expr("distance_ms DIV 1000"))
        .select("event_name", "seconds", _is_training_row("event_ms", train_until))
    )
    fitted_windows = (
        distances.where("trains")
        .groupBy("event_name")
        .agg(
            count("*").alias("train_count"),
            avg(log1p("seconds")).alias("log_mean"),
            stddev_pop(log1p("seconds")).alias("log_sd"),
        )
        .where(col("train_count") >= min_train_count)
        .selectExpr(
            "*",
            "try_cast(round(expm1(log_mean + 2 * log_sd)) AS LONG) AS window_seconds",
        )
    )
    windows = Target(spark, target).publish("join_windows", fitted_windows)
    return (
        lookup_join(
            distances.groupBy(*distances.columns).count(), windows, ["event_name"]
        )
        .groupBy(*windows.columns)
        .agg(
            expr("sum(if(trains, 0, count)) AS test_count"),
            expr("sum(if(trains OR seconds > window_seconds, 0, count)) AS covered"),
        )
        .selectExpr(
            "* EXCEPT (covered)", "try_divide(covered, test_count) AS test_coverage"
        )
    )


@job
def score_unusual_traces(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Compute anomaly scores for recent processes using a transition model fitted on older ones.

    A transition's ``surprise`` is its negative log probability. The model is a Markov chain with
    add-one smoothing, written to the ``transition_counts`` table. Rows with a null ``from_name``
    count the first event of each process.
    """
    transitions = materialize(
        build_transitions(read_events(spark, data_dir, settings))
        .groupBy(
            "bpi_id", "from_name", "to_name", _is_training_row("first_ms", train_until)
        )
        .agg(count("*").alias("times"))
    )
    train_set = transitions.where("trains")
    transition_counts = train_set.groupBy("from_name", "to_name").agg(
        F.sum("times").alias("seen")
    )
    model = Target(spark, target).publish("transition_counts", transition_counts)
    outgoing_totals = model.groupBy("from_name").agg(F.sum("seen").alias("seen_from"))
    vocab_size = model.agg(count_distinct("to_name")).scalar()

    test_set = transitions.where("NOT trains AND from_name IS NOT NULL")
    transition_scores = (
        test_set.select("from_name", "to_name")
        .distinct()
        .join(model, ["from_name", "to_name"], "left")
        .transform(lookup_join, outgoing_totals, ["from_name"], "left")
        .fillna(0)
        .withColumn(
            "surprise", -log((col("seen") + 1) / (col("seen_from") + vocab_size + 1))
        )
    )
    return (
        lookup_join(test_set, transition_scores, ["from_name", "to_name"])
        .groupBy("bpi_id")
        .agg(
            F.sum("times").alias("transition_count"),
            expr("sum(surprise * times) / sum(times) AS mean_surprise"),
            F.max("surprise").alias("max_surprise"),
        )
    )


@job
def predict_unfinished_processes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Predict, from its start event, the probability that a new process will not complete in time.

    A logistic regression on channel, producer and amount is saved under ``model`` and reloaded to
    score the test set. The ``model_error`` table compares its mean squared error with a baseline
    that predicts each channel's historical rate of unfinished processes.
    """
    output = Target(spark, target)
    events = read_events(spark, data_dir, settings)
    examples = materialize(_label_starts(events, settings, train_until))
    train_set = examples.where("trains")

    model_path = output.export_path("model")
    _fit_classifier(train_set).save(model_path)
    scored = PipelineModel.load(model_path).transform(examples.where("NOT trains"))
    probability = vector_to_array("chances")[1].alias("probability")
    predictions = output.publish(
        "predictions", scored.select("bpi_id", "channel", "unfinished", probability)
    )
    output.publish("model_error", _compute_prediction_errors(train_set, predictions))
    return predictions.drop("channel")


@job
def suggest_ids_for_unkeyed_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Suggest a process id, with a confidence score, for each event that is missing one.

    Candidate ids come from the nearest events that share a match key. The precision of each
    candidate type is estimated from training events with a known id, written to the
    ``clue_precision`` table and reported as ``confidence``. The ``held_out_accuracy`` table reports
    how often the suggestion is correct for events from ``train_until`` onwards.
    """
    output = Target(spark, target)
    events = read_events(spark, data_dir, settings)
    is_train = _is_training_row("event_ms", train_until)
    candidates = materialize(
        _find_candidate_ids(events, settings).select("*", is_train)
    )
    features = ["clue", "side", "gap_class", "looks_like_start"]
    precision = output.publish(
        "clue_precision",
        candidates.where("trains AND bpi_id IS NOT NULL")
        .groupBy(*features)
        .agg(expr("count_if(suggested_id = bpi_id) / (count(*) + 1) AS confidence")),
    )
    # Safe to broadcast: at most 5 match keys x 3 sides x 32 gap classes x 2 event types.
    scored = candidates.where("bpi_id IS NULL OR NOT trains").join(
        broadcast(precision), features
    )
    # Add a null default candidate per event so that events without a match still get a row.
    defaults = events.select(*RECORD_KEY, "bpi_id", is_train).where(
        "bpi_id IS NULL OR NOT trains"
    )
    best_candidates = materialize(
        scored.unionByName(defaults, allowMissingColumns=True)
        .select(*RECORD_KEY, "bpi_id", "suggested_id", "confidence", "clue")
        .transform(last_per_key, RECORD_KEY, ["confidence", "clue", "suggested_id"])
    )
    output.publish(
        "held_out_accuracy",
        best_candidates.where("bpi_id IS NOT NULL").selectExpr(
            "count(*) AS event_count",
            "count(suggested_id) AS suggested_count",
            "count_if(suggested_id = bpi_id) AS right_count",
        ),
    )
    return best_candidates.where("bpi_id IS NULL").drop("bpi_id")


def _is_training_row(time_ms_col: str, train_until: datetime) -> Column:
    return (timestamp_millis(time_ms_col) < train_until).alias("trains")


def _label_starts(
    envelopes: DataFrame, settings: Settings, train_until: datetime
) -> DataFrame:
    starts = get_first_starts(envelopes, "channel", "producer", "amount")
    completions = keyed(envelopes.where("event_name = 'process_completed'"))
    finished = (
        lookup_join(
            completions, starts.selectExpr("bpi_id", "event_ms AS start_ms"), ["bpi_id"]
        )
        .where(f"event_ms - start_ms BETWEEN 0 AND {settings.window_ms}")
        .selectExpr("bpi_id", "true AS finished")
        .distinct()
    )
    has_amount = "(abs(amount) < double('Infinity')) IS TRUE"
    return starts.join(finished, "bpi_id", "left").select(
        "bpi_id",
        # Encode as JSON so that null becomes its own category.
        to_json(struct("channel")).alias("channel"),
        to_json(struct("producer")).alias("producer"),
        expr(f"{has_amount} AS has_amount"),
        expr(f"if({has_amount}, log1p(abs(amount)), 0) AS log_amount"),
        expr("finished IS NULL AS unfinished"),
        _is_training_row("event_ms", train_until),
    )


def _fit_classifier(train_set: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression, adding one featureless row per class as a uniform prior."""
    prior = train_set.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id = 1 AS unfinished"
    )
    examples = train_set.unionByName(prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=["channel", "producer", "has_amount", "log_amount"],
        outputCol="features",
        numFeatures=4096,
    )
    # Scale the penalty by 1/n so that regularization weakens as the training set grows.
    classifier = LogisticRegression(
        regParam=0.5 / examples.count(),
        standardization=False,
        tol=1e-4,
        probabilityCol="chances",
    )
    labelled = examples.withColumn("label", col("unfinished").cast("double"))
    return Pipeline(stages=[hasher, classifier]).fit(labelled)


def _compute_prediction_errors(
    train_set: DataFrame, predictions: DataFrame
) -> DataFrame:
    unfinished_rate = expr("avg(double(unfinished))")
    baseline = coalesce("share", train_set.agg(unfinished_rate).scalar())
    return (
        predictions.groupBy("channel", "unfinished")
        .agg(
            count("*").alias("cases"),
            expr("sum(pow(probability - int(unfinished), 2)) AS error"),
        )
        .join(
            train_set.groupBy("channel").agg(unfinished_rate.alias("share")),
            "channel",
            "left",
        )
        .withColumn("baseline", baseline)
        .selectExpr(
            "sum(cases) AS process_count",
            "sum(error) / sum(cases) AS model_error",
            "sum(cases * pow(baseline - int(unfinished), 2)) / sum(cases) AS baseline_error",
        )
    )


def _find_candidate_ids(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Return the process ids of the nearest other matching events, per event and match key."""
    stack_args = ", ".join(
        f"'{match_key}', if({' AND '.join(f'{c} IS NOT NULL' for c in columns)},"
        f" xxhash64({', '.join(columns)}), NULL)"
        for match_key, columns in MATCH_KEYS.items()
    )
    has_start_name = equals_ignore_case(col("event_name"), settings.start_name)
    events_by_match_key = envelopes.select(
        *EVENT_ORDER,
        "bpi_id",
        has_start_name.eqNullSafe(True).alias("looks_like_start"),
        expr(f"stack({len(MATCH_KEYS)}, {stack_args}) AS (clue, shared)"),
    ).where("shared IS NOT NULL")

    keyed_event = expr("if(bpi_id IS NULL, NULL, struct(bpi_id, event_ms))")
    candidates_expr = """
        stack(3,
            'around', if(earlier.bpi_id = later.bpi_id, later.bpi_id, NULL),
                later.event_ms - earlier.event_ms,
            'earlier', nullif(earlier.bpi_id, later.bpi_id), event_ms - earlier.event_ms,
            'later', nullif(later.bpi_id, earlier.bpi_id), later.event_ms - event_ms
        ) AS (side, suggested_id, gap_ms)
    """
    return (
        Sequences.of(
            events_by_match_key, ["clue", "shared"], EVENT_ORDER, distinct=True
        )
        .running(earlier=previous(keyed_event), later=following(keyed_event))
        .rows.selectExpr(
            *EVENT_ORDER, "bpi_id", "looks_like_start", "clue", candidates_expr
        )
        .where("suggested_id IS NOT NULL")
        .selectExpr("* EXCEPT (gap_ms)", "int(log(4, 1 + gap_ms / 1000)) AS gap_class")
    )
