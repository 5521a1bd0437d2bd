"""Evaluate the models on held-out labels and check for label leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean, median

import pytest

from hirelake.learning import queries
from hirelake.sources.journal import Journal
from tests.support import (
    collect_dicts,
    assert_same_rows,
    run_sql_definition,
    make_fetch_row,
    read_input_rows,
    collect_sorted_tuples,
    write_inputs,
)


def _read_texts(data_dir):
    texts = {
        row["fetch_id"]: row["description"]
        for row in read_input_rows(data_dir, "detail_texts")
    }
    return {fetch_id: text for fetch_id, text in texts.items() if (text or "").strip()}


def _read_labels(data_dir, fold, target):
    texts = _read_texts(data_dir)
    return {
        row["fetch_id"]: row[target]
        for row in read_input_rows(data_dir, "annotations")
        if row["fold"] == fold and row[target] is not None and row["fetch_id"] in texts
    }


def _collect_validated_predictions(predictions_df, data_dir):
    """Return predictions by fetch ID, asserting one per text and equal results for equal texts."""
    texts = _read_texts(data_dir)
    rows = collect_dicts(predictions_df)
    assert sorted(row["fetch_id"] for row in rows) == sorted(texts)
    by_fetch_id = {row.pop("fetch_id"): row for row in rows}
    by_text = {texts[fetch_id]: row for fetch_id, row in by_fetch_id.items()}
    assert all(by_text[texts[fetch_id]] == row for fetch_id, row in by_fetch_id.items())
    return by_fetch_id


def _f1_score(predicted, actual):
    predicted_pairs = {
        (fetch_id, item) for fetch_id in actual for item in predicted.get(fetch_id, ())
    }
    actual_pairs = {
        (fetch_id, item) for fetch_id, items in actual.items() for item in items
    }
    return (
        2
        * len(predicted_pairs & actual_pairs)
        / (len(predicted_pairs) + len(actual_pairs))
    )


def _read_held_out_metrics(spark, output_dir, model_name):
    return Journal(spark, f"{output_dir}/{model_name}/report").latest()["held_out"]


@pytest.mark.parametrize(
    ("target", "size", "margin"),
    [
        ("level", "sample", 0.2),
        ("level", "large", 0.35),
        ("direction", "sample", 0.2),
        ("direction", "large", 0.55),
    ],
)
def test_classifiers_beat_majority_class_baseline(
    spark, request, output_dir, target, size, margin
):
    data_dir = request.getfixturevalue(f"{size}_dir")
    job = getattr(queries, f"learn_{target}")
    rows = _collect_validated_predictions(job(spark, data_dir, output_dir), data_dir)

    train_counts = Counter(_read_labels(data_dir, "train", target).values())
    held_out = _read_labels(data_dir, "test", target)
    accuracy = mean(
        rows[fetch_id][target] == label for fetch_id, label in held_out.items()
    )
    baseline = mean(
        label == train_counts.most_common(1)[0][0] for label in held_out.values()
    )
    assert accuracy >= baseline + margin
    assert all(
        row[target] in train_counts and 0 <= row["confidence"] <= 1
        for row in rows.values()
    )
    assert _read_held_out_metrics(spark, output_dir, target)[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_detects_noise_lines_and_preserves_other_lines(spark, sample_dir):
    rows = _collect_validated_predictions(
        queries.learn_noise_lines(spark, sample_dir), sample_dir
    )

    predicted = {fetch_id: row["noise_lines"] for fetch_id, row in rows.items()}
    assert _f1_score(predicted, _read_labels(sample_dir, "test", "noise_lines")) >= 0.9
    for fetch_id, text in _read_texts(sample_dir).items():
        content_lines = [
            line
            for n, line in enumerate(text.split("\n"))
            if n not in predicted[fetch_id]
        ]
        assert rows[fetch_id]["description"] == "\n".join(content_lines)


@pytest.mark.parametrize(("size", "ratio"), [("sample", 0.95), ("large", 0.7)])
def test_salary_estimates_beat_median_baseline(spark, request, size, ratio):
    data_dir = request.getfixturevalue(f"{size}_dir")
    rows = {
        (row.source, row.link): row
        for row in queries.learn_salary(spark, data_dir).collect()
    }
    current_rows = run_sql_definition(data_dir, "current_rows")
    vacancies = {(row["source"], row["link"]): row for row in current_rows}
    assert rows.keys() == vacancies.keys()

    folds = defaultdict(list)
    for key, vacancy in vacancies.items():
        has_valid_salary = 10_000 <= (vacancy["salary"] or 0) <= 5_000_000
        assert rows[key].salary == (vacancy["salary"] if has_valid_salary else None)
        assert 0 < rows[key].estimate < math.inf
        if has_valid_salary:
            folds[vacancy["date_created"] >= date(2024, 10, 1)].append(rows[key])
    train_median = median(row.salary for row in folds[False])
    mae = mean(abs(row.estimate - row.salary) for row in folds[True])
    assert mae <= ratio * mean(abs(train_median - row.salary) for row in folds[True])


@pytest.fixture(scope="module")
def relabelled_dir(tiny_dir, tmp_path_factory):
    """Copy the tiny dataset, replacing every held-out label and salary with a dummy value."""
    dummy_labels = {
        "level": "boss",
        "direction": "none",
        "stack": ["Команда"],
        "noise_lines": [1, 2, 3],
    }
    annotations = [
        row | dummy_labels if row["fold"] == "test" else row
        for row in read_input_rows(tiny_dir, "annotations")
    ]
    log_rows = [
        row | {"salary": 4_000_000} if row["date_created"] >= date(2024, 10, 1) else row
        for row in read_input_rows(tiny_dir, "raw_vacancies")
    ]
    unchanged_tables = {
        name: read_input_rows(tiny_dir, name) for name in ("detail_texts", "lexicon")
    }
    data_dir = tmp_path_factory.mktemp("relabelled")
    return write_inputs(
        data_dir, annotations=annotations, raw_vacancies=log_rows, **unchanged_tables
    )


@pytest.mark.parametrize("name", ["level", "stack_tagger", "noise_lines", "salary"])
def test_held_out_labels_do_not_affect_predictions(
    spark, tiny_dir, relabelled_dir, name
):
    job = getattr(queries, f"learn_{name}")
    assert_same_rows(
        job(spark, tiny_dir).drop("salary"), job(spark, relabelled_dir).drop("salary")
    )


@pytest.mark.parametrize("name", ["direction", "stack_tagger"])
def test_duplicate_training_texts_do_not_affect_predictions(
    spark, tiny_dir, tmp_path, name
):
    table_names = ["detail_texts", "annotations", "lexicon"]
    tables = {table: read_input_rows(tiny_dir, table) for table in table_names}
    directions, stacks = (
        _read_labels(tiny_dir, "train", target) for target in ("direction", "stack")
    )
    duplicated_fetch_id = min(directions.keys() & stacks.keys())
    for rows in (tables["detail_texts"], tables["annotations"]):
        (original,) = (row for row in rows if row["fetch_id"] == duplicated_fetch_id)
        rows.extend(original | {"fetch_id": -number} for number in range(1, 200))

    job = getattr(queries, f"learn_{name}")
    with_duplicates_df = job(spark, write_inputs(tmp_path, **tables))
    assert_same_rows(with_duplicates_df.filter("fetch_id >= 0"), job(spark, tiny_dir))


def test_handles_single_label_and_texts_without_tokens(spark, tmp_path):
    texts = [
        {
            "fetch_id": fetch_id,
            "source": "a",
            "link": str(fetch_id),
            "description": text,
        }
        for fetch_id, text in enumerate(["SQL", "—\n", "<br>", " \xa0", None])
    ]
    labels = [
        {
            "fetch_id": 0,
            "fold": "train",
            "level": "junior",
            "stack": [],
            "noise_lines": [],
        }
    ]
    data_dir = write_inputs(tmp_path, detail_texts=texts, annotations=labels)

    def get_predictions(job, column):
        return [
            row[column]
            for row in _collect_validated_predictions(
                job(spark, data_dir), data_dir
            ).values()
        ]

    assert get_predictions(queries.learn_level, "level") == ["junior"] * 3
    assert get_predictions(queries.learn_stack_tagger, "stack") == [[]] * 3
    assert get_predictions(queries.learn_noise_lines, "noise_lines") == [[]] * 3
    topics = queries.discover_directions(spark, data_dir).collect()
    assert {row.fetch_id: row.topic for row in topics} == {0: 0, 1: None, 2: None}
    with pytest.raises(ValueError, match="different labels"):
        queries.learn_direction(spark, data_dir)


def test_models_fall_back_to_rules_without_labels(spark, tmp_path):
    text = "SQL\nОклад: 70 000 ₽"
    vacancy = dict.fromkeys(
        ["source", "link", "name", "location", "level", "company"], "a"
    )
    vacancy |= {"row_id": 1, "version": 1, "sign": 1, "date_created": date(2024, 1, 1)}
    data_dir = write_inputs(
        tmp_path,
        detail_texts=[{"fetch_id": 1, "description": text}],
        raw_vacancies=[vacancy | {"description": text}],
        lexicon=[(1, "stack", "sql", "SQL", 1)],
    )
    assert queries.learn_stack_tagger(spark, data_dir).first().stack == ["SQL"]
    assert queries.learn_noise_lines(spark, data_dir).first().description == text
    assert queries.learn_salary(spark, data_dir).first().estimate == pytest.approx(
        70_000
    )


def test_topics_align_with_labelled_directions(spark, large_dir):
    rows = queries.discover_directions(spark, large_dir).collect()
    directions = _read_labels(large_dir, "train", "direction") | _read_labels(
        large_dir, "test", "direction"
    )
    label_counts_by_topic = defaultdict(Counter)
    for row in rows:
        if row.fetch_id in directions:
            label_counts_by_topic[row.topic][directions[row.fetch_id]] += 1

    majority_count = sum(
        max(counts.values()) for counts in label_counts_by_topic.values()
    )
    assert (
        majority_count
        / sum(counts.total() for counts in label_counts_by_topic.values())
        >= 0.7
    )
    texts = _read_texts(large_dir)
    rows_with_text = [
        row
        for row in read_input_rows(large_dir, "detail_texts")
        if row["fetch_id"] in texts
    ]
    assert len(rows) == len({(row["source"], row["link"]) for row in rows_with_text})


def test_proposes_labelled_technologies_missing_from_lexicon(spark, large_dir):
    rows = queries.discover_new_technologies(spark, large_dir).collect()
    proposals = {row.word: row for row in rows}
    lexicon_labels = {entry["label"] for entry in read_input_rows(large_dir, "lexicon")}
    test_labels = {
        name
        for stack in _read_labels(large_dir, "test", "stack").values()
        for name in stack
    }

    assert {
        proposals[name.lower()].proposal for name in test_labels - lexicon_labels
    } == {"new"}
    assert proposals["pyhton"].technology == proposals["питоне"].technology == "Python"
    slang_matches = [proposals[word].technology for word in ("кубере", "ноде", "торче")]
    assert slang_matches == ["Kubernetes", "Node.js", "PyTorch"]
    assert len(proposals) < 60


def test_four_disjoint_vocabularies_produce_four_topics(spark, tmp_path):
    subjects = [
        "python django api",
        "sql отчёты метрики",
        "figma макеты шрифты",
        "linux сети bash",
    ]
    texts = [
        make_fetch_row(n, str(n), datetime(2025, 1, 1), description=subjects[n % 4])
        for n in range(24)
    ]
    topics_df = queries.discover_directions(
        spark, write_inputs(tmp_path, detail_texts=texts), topics=4
    )
    topics = {(frozenset(row.keywords), row.topic_size) for row in topics_df.collect()}
    assert topics == {(frozenset(subject.split()), 6) for subject in subjects}
