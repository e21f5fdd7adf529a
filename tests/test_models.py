"""Tests for the ML jobs: holdout accuracy, data leakage, edge cases and model persistence."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed, load_feed_and_sheets
from longstop.feed.sql import CHASE_STATES, WITH_FEED
from longstop.functions.text import has_text
from longstop.models import in_play, next_ball, queries, rain, styles, winner
from longstop.models.learning import PredictionTask, fit, load_model, save_model
from longstop.sources.tables import load
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)

DECIDED = """(SELECT *, winner = team1 AS team1_won FROM match_sheets
    WHERE team1 <> team2 AND winner IN (team1, team2) AND match_date IS NOT NULL)"""
CHASES = f"(FROM ({CHASE_STATES}) JOIN match_sheets USING (match_id) WHERE chaser_won IS NOT NULL)"
OUTCOMES = f"""({WITH_FEED} SELECT *,
    CASE WHEN is_out THEN 'wicket' WHEN hit IN (4, 6) THEN 'boundary' WHEN runs = 0 THEN 'dot'
        ELSE 'other' END AS actual
    FROM play JOIN match_sheets USING (match_id) WHERE innings <= 2)"""
FIRST_INNINGS = """(SELECT match_id, m.date AS match_date, (sum(runs) FILTER ("over" < 10))::BIGINT AS halfway_runs,
    sum(runs)::BIGINT AS final_runs FROM stored_matches m JOIN stored_deliveries USING (match_id)
    WHERE innings = 1 AND NOT m.is_dls GROUP BY 1, 2 HAVING min("over") < 10 AND max("over") >= 10)"""


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(folder, large_dir):
    """Return True only for the large sample tables; the edge-case tables are noise, so accuracy checks skip them."""
    return folder == large_dir


def held_out(result_df, source_sql, columns, folder):
    """Assert that the result has exactly the source's rows from 2022 on, and return it as a pandas DataFrame."""
    actual = result_df.toArrow()
    expected = run_sql(
        f"SELECT {', '.join(columns)} FROM {source_sql} WHERE match_date >= '2022-01-01'",
        folder,
    )
    assert expected.num_rows
    assert_same_rows(actual.select(columns), expected)
    return actual.to_pandas()


def training(source_sql, column, folder):
    return run_sql(
        f"SELECT {column} FROM {source_sql} WHERE match_date < '2022-01-01'", folder
    ).to_pandas()[column]


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_winner_model(spark, folder, has_signal, tmp_path):
    holdout = held_out(
        queries.train_match_winner_model(spark, folder, tmp_path),
        DECIDED,
        ["match_id", "team1_won"],
        folder,
    )
    assert holdout.team1_win_probability.between(0, 1, inclusive="neither").all()
    loss = log_loss(holdout.team1_won, holdout.team1_win_probability)
    train_labels = training(DECIDED, "team1_won", folder)
    metadata = json.loads(
        (tmp_path / "models" / "match_winner" / "v1" / "metadata.json").read_text()
    )
    assert (metadata["training_rows"], metadata["metrics"]["held_out"]["log_loss"]) == (
        len(train_labels),
        pytest.approx(loss),
    )
    if has_signal:
        assert loss <= 0.95 * log_loss(holdout.team1_won, train_labels.mean())


def test_predictions_correlate_with_historical_win_rates(spark, folder, has_signal):
    win_rate_sql = f"""coalesce((SELECT avg((winner = s.team)::INT) FROM {DECIDED}
        WHERE s.team IN (team1, team2) AND s.match_date - match_date BETWEEN 1 AND 730), 0.5)"""
    unplayed = run_sql(
        f"""SELECT match_id, {win_rate_sql.replace("s.team", "s.team1")} - {win_rate_sql.replace("s.team", "s.team2")} AS edge
        FROM match_sheets s WHERE team1 <> team2 AND match_date IS NOT NULL AND winner IS NULL AND outcome IS NULL""",
        folder,
    ).to_pandas()
    scored = (
        queries.predict_unplayed_matches(spark, folder)
        .toPandas()
        .merge(unplayed, how="outer", validate="1:1")
    )
    assert (
        len(scored) == len(unplayed)
        and scored.team1_win_probability.between(0, 1, inclusive="neither").all()
    )
    assert (
        scored.predicted_winner
        == scored.team1.where(scored.team1_win_probability >= 0.5, scored.team2)
    ).all()
    if has_signal:
        assert scored.team1_win_probability.corr(scored.edge) >= 0.5


def test_backtest(spark, folder, has_signal, tmp_path):
    scored_df = queries.backtest_winner_model(spark, folder, tmp_path)
    expected_sql = f"""SELECT f.match_id, year(f.match_date), count(p.match_id), f.team1_won,
        (count(*) FILTER (p.team1_won) + 1) / (count(p.match_id) + 2)
        FROM {DECIDED} f LEFT JOIN {DECIDED} p ON year(p.match_date) < year(f.match_date)
        WHERE year(f.match_date) BETWEEN 2020 AND 2024 GROUP BY ALL"""
    assert_same_rows(
        scored_df.drop("team1_win_probability"), run_sql(expected_sql, folder)
    )
    scored = scored_df.toPandas()
    assert (scored.team1_win_probability[scored.training_matches == 0] == 0.5).all()
    summary = spark.read.parquet(f"{tmp_path}/backtest_summary.parquet").toPandas()
    loss, baseline_loss = (
        log_loss(scored.team1_won, probs)
        for probs in (scored.team1_win_probability, scored.baseline_probability)
    )
    pooled_losses = np.average(
        summary[["log_loss", "baseline_log_loss"]], axis=0, weights=summary.fixtures
    )
    assert pooled_losses == pytest.approx([loss, baseline_loss])
    if has_signal:
        assert loss <= 0.95 * baseline_loss


def test_chase_model(spark, folder, has_signal):
    columns = [
        "match_id",
        "ball_seq",
        "runs_needed",
        "balls_left",
        "wickets_left",
        "chaser_won",
    ]
    holdout = held_out(
        queries.chase_win_probability(spark, folder), CHASES, columns, folder
    )
    assert holdout.win_probability.between(0, 1).all()
    if has_signal:
        base_rate = training(CHASES, "chaser_won", folder).mean()
        assert ((holdout.win_probability - holdout.chaser_won) ** 2).mean() <= 0.7 * (
            (base_rate - holdout.chaser_won) ** 2
        ).mean()


def test_first_innings_projection(spark, folder, has_signal):
    holdout = held_out(
        queries.first_innings_projection(spark, folder),
        FIRST_INNINGS,
        ["match_id", "halfway_runs", "final_runs"],
        folder,
    )
    assert (
        np.isfinite(holdout.projected_runs).all()
        and (holdout.projected_runs >= holdout.halfway_runs).all()
    )

    def rmse(estimate):
        return np.sqrt(((estimate - holdout.final_runs) ** 2).mean())

    if has_signal:
        assert rmse(holdout.projected_runs) <= 0.75 * rmse(
            training(FIRST_INNINGS, "final_runs", folder).mean()
        )
        assert rmse(holdout.projected_runs) < rmse(2 * holdout.halfway_runs)


def test_next_ball_model(spark, folder, has_signal):
    holdout = held_out(
        queries.next_ball_outcome_model(spark, folder),
        OUTCOMES,
        ["match_id", "ball_seq", "actual"],
        folder,
    )
    probs = holdout.filter(like="p_")
    assert (probs > 0).all(axis=None) and np.allclose(probs.sum(axis=1), 1)
    if has_signal:
        true_class_probs = sum(
            holdout[f"p_{outcome}"] * (holdout.actual == outcome)
            for outcome in next_ball.OUTCOME_PRIORS
        )
        baseline_probs = holdout.actual.map(
            training(OUTCOMES, "actual", folder).value_counts(normalize=True)
        )
        assert (
            -np.log(true_class_probs).mean() <= 0.997 * -np.log(baseline_probs).mean()
        )


def test_player_style_clusters(spark, folder, has_signal):
    players = queries.player_style_clusters(spark, folder).toPandas()
    assert (
        len(players)
        and players.cluster.between(0, 4).all()
        and (players.balls >= 60).all()
    )
    if has_signal:
        features = players[list(styles.STYLE_FEATURES)]
        standardized = (features - features.mean()) / features.std(ddof=0)
        centroids = standardized.groupby(players.cluster).mean().to_numpy()
        squared_distances = ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(
            axis=2
        )
        assert (
            len(centroids) == 5
            and (squared_distances.argmin(axis=1) == players.cluster).mean() >= 0.95
        )
        assert (
            squared_distances[players.index, players.cluster].sum()
            <= 0.45 * (standardized.to_numpy() ** 2).sum()
        )


def test_identical_batters_are_assigned_to_same_cluster(spark):
    balls = [
        {"innings": 1, "over": 3, "batsman": name, "runs": runs}
        for name in "ABC"
        for runs in (0, 1, 1)
    ]
    clustered_df = styles.cluster_batting_styles(
        make_dataframe(spark, "deliveries", balls), min_balls=3
    )
    assert len({row.cluster for row in clustered_df.collect()}) == 1


def test_winner_features_do_not_leak_same_day_or_future_data(spark, data_dir):
    feed, sheets = load_feed_and_sheets(spark, data_dir)
    cutoff_date = (
        sheets.where("winner = team1 AND match_date > '2019-01-01'")
        .agg(F.min("match_date"))
        .first()[0]
    )
    on_or_after_cutoff = F.col("match_id").isin(
        [
            row.match_id
            for row in sheets.where(F.col("match_date") >= cutoff_date).collect()
        ]
    )
    perturbed_sheets = sheets.withColumn(
        "winner", F.when(on_or_after_cutoff, F.col("team2")).otherwise(F.col("winner"))
    )
    perturbed_feed = BallFeed(
        feed.records.withColumn(
            "extras", F.when(on_or_after_cutoff, 9).otherwise(F.col("extras"))
        )
    )
    original_df, perturbed_df = (
        winner.winner_features(*tables).drop("team1_won")
        for tables in ((feed, sheets), (perturbed_feed, perturbed_sheets))
    )
    assert_same_rows(
        *(
            df.where(F.col("match_date") <= cutoff_date)
            for df in (original_df, perturbed_df)
        )
    )
    assert collect_sorted_rows(original_df) != collect_sorted_rows(perturbed_df)


def test_next_ball_features_do_not_leak_current_or_future_balls(spark, small_dir):
    feed, sheets = load_feed_and_sheets(spark, small_dir)
    latest_match_id = (
        sheets.join(feed.records, "match_id", "left_semi")
        .agg(F.max_by("match_id", "match_date"))
        .first()[0]
    )
    in_latest_match = F.col("match_id") == latest_match_id
    perturbed_runs = F.when(in_latest_match & (F.col("ball_seq") >= 40), 6).otherwise(
        F.col("runs_off_bat")
    )
    perturbed_feed = BallFeed(feed.records.withColumn("runs_off_bat", perturbed_runs))
    original_df, perturbed_df = (
        next_ball.build_next_ball_features(ball_feed, sheets)
        for ball_feed in (feed, perturbed_feed)
    )
    assert_same_rows(
        *(
            df.where(~in_latest_match | (F.col("ball_seq") <= 40)).drop("outcome")
            for df in (original_df, perturbed_df)
        )
    )


def test_chase_win_probability_does_not_leak_current_ball_future_balls_or_result(
    spark, data_dir, tmp_path
):
    feed, sheets = load_feed_and_sheets(spark, data_dir)
    original_df = in_play.chase_win_probability(feed, sheets, tmp_path).drop(
        "chaser_won"
    )
    match_id, ball_seq = (
        original_df.where("balls_left = 90").select("match_id", "ball_seq").first()
    )
    in_match = F.col("match_id") == match_id
    perturbed_runs = F.when(in_match & (F.col("ball_seq") >= ball_seq), 6).otherwise(
        F.col("runs_off_bat")
    )
    loser = F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(
        F.col("team1")
    )
    perturbed_feed = BallFeed(feed.records.withColumn("runs_off_bat", perturbed_runs))
    perturbed_sheets = sheets.withColumn(
        "winner", F.when(in_match, loser).otherwise(F.col("winner"))
    )
    perturbed_df = in_play.chase_win_probability(
        perturbed_feed, perturbed_sheets, tmp_path
    ).drop("chaser_won")
    assert_same_rows(
        *(
            df.where(~in_match | (F.col("ball_seq") <= ball_seq))
            for df in (original_df, perturbed_df)
        )
    )
    assert collect_sorted_rows(original_df) != collect_sorted_rows(perturbed_df)


def played(match_id, first_innings_runs, second_innings_runs, wickets=0):
    """Build ball records for a synthetic match: A then B score the given runs, and B's first `wickets` balls are dismissals."""
    return [
        {
            "match_id": match_id,
            "ball_seq": ball_seq,
            "innings": 1 + (ball_seq >= len(first_innings_runs)),
            "batting_team": "AB"[ball_seq >= len(first_innings_runs)],
            "striker": f"batter {match_id}",
            "bowler": f"bowler {match_id}",
            "runs_off_bat": runs,
            "wicket_type": (
                "bowled" if 0 <= ball_seq - len(first_innings_runs) < wickets else None
            ),
            "received_at": NOON,
        }
        for ball_seq, runs in enumerate(first_innings_runs + second_innings_runs)
    ]


def test_swings_cover_every_ball_sum_to_result_and_are_fully_attributed(
    spark, data_dir, tmp_path
):
    # A tie, a no-result with the chasing team far ahead, a DLS win on a lower score, and a match without a sheet.
    edge_case_chases = {-1: [1] * 120, -2: [3] * 35, -3: [2] * 40, -4: [1] * 6}
    outcomes = {
        -1: {"outcome": "tie"},
        -2: {"outcome": "no result"},
        -3: {"method": "DLS", "winner": "B"},
    }
    feed, sheets = load_feed_and_sheets(spark, data_dir)
    records = [
        record
        for match_id, chase in edge_case_chases.items()
        for record in played(match_id, [1] * 120, chase)
    ]
    feed = BallFeed(feed.records.union(make_dataframe(spark, "ball_records", records)))
    sheets = sheets.union(
        make_dataframe(
            spark,
            "match_sheets",
            [
                {"match_id": n, "team1": "A", "team2": "B", **outcome}
                for n, outcome in outcomes.items()
            ],
        )
    )
    allotments_df = make_dataframe(
        spark,
        "match_allotments",
        [{"match_id": -3, "first_overs": 20, "second_overs": 10}],
    )
    swings_df = in_play.compute_ball_swings(
        feed,
        sheets,
        rain.compute_calibrated_targets(feed, sheets, allotments_df),
        tmp_path,
    )

    net_chaser_swing = F.sum(
        F.when(F.col("innings") == 2, 1).otherwise(-1) * F.col("swing")
    )
    net_swings = dict(swings_df.groupBy("match_id").agg(net_chaser_swing).collect())
    results = dict(
        collect_sorted_rows(
            run_sql(f"SELECT DISTINCT match_id, chaser_won FROM {CHASES}", data_dir)
        )
    ) | {-1: 0.5, -3: 1}
    initial_probs = [results[match_id] - net_swings[match_id] for match_id in results]
    assert (
        initial_probs == pytest.approx([initial_probs[0]] * len(results))
        and 0.3 < initial_probs[0] < 0.7
    )
    assert 0.9 < initial_probs[0] + net_swings[-2] < 1
    # With the unrevised target, the last ball would have swung from a near-certain loss to a win.
    assert abs(swings_df.where("match_id = -3 AND ball_seq = 159").first().swing) < 0.1

    contributions_df = in_play.aggregate_win_contributions(swings_df)
    with_striker_df = (
        feed.records.where("innings IN (1, 2)").where(has_text("striker")).distinct()
    )
    assert (
        contributions_df.agg(F.sum("balls_faced")).first()[0] == with_striker_df.count()
    )
    player_totals = dict(
        contributions_df.where("player LIKE '% -%'")
        .select("player", "total_contribution")
        .collect()
    )
    assert all(
        player_totals[f"batter {n}"]
        == pytest.approx(-player_totals[f"bowler {n}"])
        != 0
        for n in edge_case_chases
    )

    events_df = swings_df.join(
        feed.records.select("match_id", "ball_seq", "runs_off_bat", "wicket_type"),
        ["match_id", "ball_seq"],
    )
    avg_six_swing, avg_bowled_swing = (
        events_df.where(condition).agg(F.avg("swing")).first()[0]
        for condition in ("runs_off_bat = 6", "wicket_type = 'bowled'")
    )
    assert avg_bowled_swing < 0 < avg_six_swing

    swings = swings_df.toPandas().fillna({"season": "?", "striker": "", "bowler": ""})
    contributions = (
        contributions_df.toPandas()
        .fillna({"season": "?"})
        .set_index(["season", "player"])
    )
    for role, column, sign in (
        ("striker", "batting_contribution", 1),
        ("bowler", "bowling_contribution", -1),
    ):
        expected = (
            swings[swings[role].str.strip() != ""].groupby(["season", role]).swing.sum()
        )
        assert np.allclose(contributions[column][expected.index], sign * expected)


def load_rain_chases(spark, folder):
    return rain.rain_chases(
        *load_feed_and_sheets(spark, folder), load(spark, folder, "match_allotments")
    )


def test_revised_targets_mostly_agree_with_recorded_winners(spark, large_dir):
    targets = queries.rain_revised_targets(spark, large_dir).toPandas()
    assert (
        targets.match_id.is_unique
        and targets.allotment_is_certain.sum() > 100
        and targets.agrees_with_sheet.mean() >= 0.85
    )


def test_resource_model_generalizes_to_later_matches(spark, large_dir):
    chases_df = load_rain_chases(spark, large_dir)
    resource_model = rain.ResourceModel(
        rain.calibrate_decays(chases_df.where("match_date < '2019-01-01'"))
    )
    holdout = rain.compute_revised_targets(
        chases_df.where("match_date >= '2019-01-01'"), resource_model
    ).toPandas()
    assert len(holdout) > 50 and holdout.agrees_with_sheet.mean() >= 0.8


def test_decays_are_calibrated_out_of_fold(spark, large_dir):
    chases_df = load_rain_chases(spark, large_dir).where(
        f"pmod(xxhash64(match_id), {rain.NUM_FOLDS}) = 0"
    )
    first_fold_decay, *other_decays = rain.calibrate_decays(chases_df)
    assert (
        first_fold_decay == rain.STANDARD_DECAY
        and rain.STANDARD_DECAY not in other_decays
    )


def test_batting_depth_decreases_with_each_wicket(spark, data_dir):
    depths = rain.fit_depths(*load_feed_and_sheets(spark, data_dir))
    assert (
        depths[0] == 1
        and (np.diff(depths) < 0).all()
        and 0 < depths[9] < 0.2 < depths[4] < 0.6
    )


def test_revised_target_depends_on_allotment_and_par_score_on_wickets(spark):
    # Chases against a first innings of 120, as match_id: (runs per ball, wickets, second_overs value).
    chases = {
        1: ([1] * 120, 0, 20),
        2: ([6] * 30, 0, 15),
        3: ([2] * 90, 0, 90),
        4: ([1] * 60, 0, 15),
        5: ([1] * 60, 9, 15),
        6: ([1] * 28, 0, 0),
    }
    records = [
        record
        for n, (runs, wickets, _) in chases.items()
        for record in played(n, [1] * 120, runs, wickets)
    ]
    chases_df = rain.rain_chases(
        BallFeed(make_dataframe(spark, "ball_records", records * 2)),
        make_dataframe(
            spark,
            "match_sheets",
            [{"match_id": n, "method": "D/L", "winner": "B"} for n in (0, *chases)],
        ),
        make_dataframe(
            spark,
            "match_allotments",
            [{"match_id": n, "second_overs": chase[2]} for n, chase in chases.items()],
        ),
    )
    full_length, fast, slow, no_wickets, nine_wickets, unknown = sorted(
        rain.compute_revised_targets(chases_df, rain.ResourceModel([0.01])).collect()
    )
    assert (
        full_length.par_score,
        full_length.revised_target,
        full_length.par_winner,
    ) == (120, 121, None)
    # 15 overs provide (1 - e^-0.9) / (1 - e^-1.2) of the resources of 20 overs, which scales 120 to 101.9 runs.
    assert {row.revised_target for row in (fast, slow, no_wickets, nine_wickets)} == {
        102
    }
    assert (fast.agrees_with_sheet, no_wickets.agrees_with_sheet) == (True, False)
    assert (
        no_wickets.par_score,
        no_wickets.par_winner,
        nine_wickets.par_score,
        nine_wickets.par_winner,
    ) == (57, "B", 85, "A")
    assert (unknown.revised_target, unknown.par_score, unknown.agrees_with_sheet) == (
        None,
        None,
        None,
    )
    assert (
        unknown.allotment_is_certain,
        unknown.target_at_least,
        unknown.target_at_most,
    ) == (False, 45, 121)


def test_saved_models_are_versioned_and_reproduce_predictions(spark, tmp_path):
    task = PredictionTask("trial", ("id",), "label", classes=2)
    df = spark.range(40).withColumn("label", F.col("id") % 7 < F.col("id") / 6)
    model_v1 = fit(task, df)
    model_v2 = fit(task, df.where("id < 30"))
    assert [
        save_model(spark, model, tmp_path, {})[-2:] for model in (model_v1, model_v2)
    ] == ["v1", "v2"]
    (tmp_path / "trial" / "v3").mkdir()

    assert (
        model_v1.training_hash
        != model_v2.training_hash
        == load_model(spark, task, tmp_path).training_hash
    )
    loaded_model = load_model(spark, task, tmp_path, version=1)
    probs = [row[0] for row in df.select(loaded_model.chances()[1]).collect()]
    assert probs == pytest.approx(
        1
        / (
            1
            + np.exp(
                -model_v1.fitted.intercept
                - model_v1.fitted.coefficients[0] * np.arange(40)
            )
        )
    )
    with pytest.raises(ValueError):
        load_model(
            spark, PredictionTask("trial", ("other",), "label", classes=2), tmp_path
        )
    with pytest.raises(FileNotFoundError):
        load_model(spark, task, tmp_path, version=3)
