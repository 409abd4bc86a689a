"""Builders for small synthetic test inputs."""

import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from taktwerk.operators.pair_map import PairMap
from taktwerk.runtime.session import create_local_dataframe

BASE_TIME = datetime(2024, 1, 1, 8)
MACHINE_FOLDER_PATTERN = r"mc(\d+)/"
SIGNALS = ("a", "b", "c")
SAMPLE_SCHEMA = (
    "machine_id bigint, sample_id bigint, arrived_at timestamp_ntz, ts timestamp_ntz, "
    "a tinyint, b tinyint, c tinyint"
)

# Covers a duplicate row, a name with two mappings, x equal to y, and a signal no logger records.
PAIR_MAP = PairMap(
    (
        ("press", "a", "b"),
        ("twice", "b", "c"),
        ("twice", "b", "c"),
        ("either", "a", "c"),
        ("either", "c", "b"),
        ("tick", "c", "c"),
        ("unwired", "a", "z"),
    )
)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_random_samples(seed: int, n: int = 600, span_seconds: int = 300) -> list[dict]:
    """Generate skewed samples with tied or null times, invalid levels, duplicates and late data."""
    rng = random.Random(seed)
    samples = []
    for sample_id in range(n):
        offset = rng.randrange(300) * span_seconds / 300 + rng.choice([0, 0, 0.0015])
        sample = {
            "machine_id": rng.choice([1, 1, 1, 1, 2, 3]),
            "sample_id": sample_id,
            "arrived_at": at(
                span_seconds + offset * 6 // span_seconds + rng.choice([0, 0, 0, 3])
            ),
            "ts": None if rng.random() < 0.03 else at(offset),
            **{
                name: rng.choice([0, 0, 0, 1, 1, 1, 1, 1, 1, None, 2, -1])
                for name in SIGNALS
            },
        }
        samples += [sample] * rng.choice([1, 1, 1, 1, 2, 4])
    rng.shuffle(samples)
    return samples


def make_samples_df(spark, samples: list[dict]):
    return create_local_dataframe(
        spark, [tuple(sample.values()) for sample in samples], SAMPLE_SCHEMA
    )


def make_logger_text(header: str, *lines: str, line_end: str = "\n") -> str:
    return line_end.join(["記録計①,unit", "interval,100", header, *lines, ""])


def format_log_line(seconds: float, *levels) -> str:
    return ",".join([at(seconds).isoformat(" ", "milliseconds"), *map(str, levels)])


def write_file(
    root: Path, path: str, content: str | bytes, modified: float = 0
) -> None:
    """Write a logger file whose modification time is ``modified`` seconds after ``BASE_TIME``."""
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode("cp932") if isinstance(content, str) else content)
    mtime = at(modified).replace(tzinfo=UTC).timestamp()
    os.utime(file, (mtime, mtime))


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }
