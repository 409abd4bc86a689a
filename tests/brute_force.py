"""Naive pure-Python reference implementations used to verify the Spark results."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from fractions import Fraction


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def build_timelines(
    samples: Iterable[dict], order_by: Sequence[str]
) -> dict[int, list[dict]]:
    """Return each machine's samples, deduplicated and sorted, excluding null timestamps."""
    by_key = {
        (s["machine_id"], *(s[name] for name in order_by)): s
        for s in samples
        if s["ts"]
    }
    return group_by(
        (by_key[key] for key in sorted(by_key)), lambda sample: sample["machine_id"]
    )


def find_rising_edges(
    samples, signals, order_by=("ts", "sample_id"), debounce=1
) -> list[tuple[dict, str]]:
    """Return (sample, signal) wherever ``debounce`` 1s follow a 0. Samples may omit a signal."""
    pattern, edges = [0] + [1] * debounce, []
    for timeline in build_timelines(samples, order_by).values():
        for signal in signals:
            signal_samples = [sample for sample in timeline if signal in sample]
            levels = [0] + [sample[signal] or 0 for sample in signal_samples]
            edges += [
                (sample, signal)
                for i, sample in enumerate(signal_samples)
                if levels[i : i + len(pattern)] == pattern
            ]
    return edges


def events(rising_edges, pair_map, delivery_keys=()) -> list[tuple]:
    """Build (machine, name, delivery, time, io) tuples, whose sort order is the matching order."""
    return [
        (
            sample["machine_id"],
            name,
            tuple(sample[key] for key in delivery_keys),
            sample["ts"],
            io,
        )
        for sample, signal in rising_edges
        for name, x, y in pair_map.rows
        for io, mapped_signal in (("X", x), ("Y", y))
        if mapped_signal == signal
    ]


def match_events(
    all_events: Iterable[tuple], policy: str
) -> tuple[list[tuple], list[tuple]]:
    """Return pairs (machine, name, start, end, ms) and open starts (machine, name, start)."""
    pairs, open_starts = [], []
    for motion, motion_events in group_by(
        sorted(all_events), lambda event: event[:2]
    ).items():
        pending_starts = []
        for *_, time, io in motion_events:
            if io == "X":
                pending_starts.append(time)
            elif pending_starts:
                start = pending_starts.pop(0 if policy == "fifo" else -1)
                duration_ms = (time - start) / timedelta(milliseconds=1)
                pairs.append((*motion, start, time, math.trunc(duration_ms)))
        open_starts += [(*motion, start) for start in pending_starts]
    return pairs, open_starts


def compute_cycles(
    samples, pair_map, policy="fifo", debounce=1
) -> tuple[list[tuple], list[tuple]]:
    return match_events(
        events(
            find_rising_edges(samples, pair_map.signals, debounce=debounce), pair_map
        ),
        policy,
    )


def parse_logger_time(text: str | None) -> datetime | None:
    for date_format in ("%Y-%m-%d", "%Y/%m/%d"):
        try:
            time = datetime.strptime(text or "", f"{date_format} %H:%M:%S.%f")
        except ValueError:
            continue
        if time.strftime(f"{date_format} %H:%M:%S.%f") == text + "000":
            return time
    return None


def parse_logger_file(
    content: bytes, signals: Sequence[str]
) -> tuple[list[str], list[dict]]:
    """Return a file's non-empty lines and a parsed sample for each line after the header."""
    lines = [
        line for line in re.split(r"\r?\n", content.decode("cp932", "replace")) if line
    ]
    samples = []
    for line_no, line in enumerate(lines[3:], start=1):
        header = lines[2].split(",")
        cells = dict(reversed(list(zip(header, line.split(",") + [""] * len(header)))))
        sample = {"line_no": line_no, "ts": parse_logger_time(cells.get("TIME"))}
        for signal in set(signals) & set(header):
            is_tinyint = (
                re.fullmatch(r"[+-]?[0-9]+", cells[signal])
                and -128 <= int(cells[signal]) < 128
            )
            sample[signal] = int(cells[signal]) if is_tinyint else None
        samples.append(sample)
    return lines, samples


def quantile(values: Iterable[int], probability: float) -> Fraction:
    sorted_values = sorted(values)
    position = Fraction(str(probability)) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + position % 1 * (upper - lower)


def most_frequent(values: Iterable):
    """Return the mode, breaking ties by smallest value, or None for empty input."""
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def fit_predictor(training_rows: Sequence[tuple]) -> Callable:
    """Fit on (x, y) rows and return a function that predicts the most frequent y for an x."""
    global_mode = most_frequent(y for _, y in training_rows)
    rows_by_x = group_by(training_rows, lambda row: row[0])
    mode_by_x = {x: most_frequent(y for _, y in rows) for x, rows in rows_by_x.items()}
    return lambda x: mode_by_x.get(x, global_mode)


def select_features_greedily(
    train: list[dict], test: list[dict], candidates, target
) -> list[tuple]:
    def score(features: list[str]) -> int:
        predict = fit_predictor(
            [(tuple(row[name] for name in features), row[target]) for row in train]
        )
        return sum(
            predict(tuple(row[name] for name in features)) == row[target]
            for row in test
        )

    selected = []
    steps = [(0, None, score([]), len(test))]
    while remaining := sorted(set(candidates) - set(selected)):
        best = max(remaining, key=lambda name: score([*selected, name]))
        if score([*selected, best]) <= score(selected):
            break
        selected.append(best)
        steps.append((len(selected), best, score(selected), len(test)))
    return steps
