"""Synthetic feature lines, listings, settings, logs and scores, many deliberately malformed."""

import json
from datetime import datetime

import numpy as np

NOON = datetime(2024, 3, 10, 12)
CLASS_NAMES = sorted(
    [
        "Zeta",
        "alpha",
        "alpha-ish",
        "alpha_formB",
        "alpha_formb",
        "beta mixed",
        "image",
        "ébène",
    ]
    + [f"kind_{number}" for number in range(113)],
    key=str.encode,
)


def listing_rows(names=CLASS_NAMES) -> list[tuple]:
    entries = [(name, True) for name in [*reversed(names), "alpha.old", ".cache"]]
    return [
        (f"data/train/{name}", is_folder)
        for name, is_folder in [*entries, ("a.txt", False)]
    ]


def make_csv_line(*leading_fields, values=(), length=4096) -> str:
    """Build a CSV line from the leading fields and the values, zero-padded to ``length`` values."""
    return ",".join(
        map(str, [*leading_fields, *values, *["0.0"] * (length - len(values))])
    )


def edge_case_lines(labelled: bool) -> list[tuple[str, str | None]]:
    """Return (expected status, line text) pairs."""
    prefix = ["a.jpg", "7"] if labelled else ["a.jpg"]
    valid_values = [
        "1",
        "+2.",
        "-.5",
        "1e3",
        "2.5E-3",
        "-0.0",
        "1e-60",
        "3.4e38",
        "007",
        "0.1",
    ]
    invalid_values = [
        "nan",
        "NaN",
        "inf",
        "-Infinity",
        "n/a",
        "",
        " 1",
        "1 ",
        "1e39",
        "-4e38",
        "9" * 40,
    ]
    invalid_values += [
        "1f",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "1.2.3",
        "--1",
        "١",
        "1\r",
        "1_0",
    ]
    cases = [
        ("good", make_csv_line(*prefix)),
        ("good", make_csv_line(*prefix)),
        ("good", make_csv_line(*prefix, values=valid_values) + "\r"),
        ("good", make_csv_line("Image", *prefix[1:], values=np.arange(4096) / 4096)),
        ("good", make_csv_line(' å "b".jpg', *prefix[1:], values=["0.25"])),
        ("blank", None),
        ("blank", ""),
        ("blank", "\r"),
        ("header", make_csv_line("image", *["label"] * labelled, values=range(4096))),
        ("header", make_csv_line("image", *prefix[1:])),
        ("header", "image\r"),
        ("field_count", " "),
        ("field_count", "\r\r"),
        ("field_count", make_csv_line(*prefix, length=4095)),
        ("field_count", make_csv_line(*prefix) + ","),
        ("field_count", make_csv_line("", *prefix[1:], length=3)),
        ("no_image", make_csv_line("", *["x"] * labelled, values=["nan"])),
        ("bad_value", make_csv_line(*prefix) + "\r\r"),
        ("bad_value", make_csv_line(*prefix) + "\n"),
        *[
            ("bad_value", make_csv_line(*prefix, values=["0.5", text]))
            for text in invalid_values
        ],
    ]
    if labelled:
        cases += [
            ("good", make_csv_line("b.jpg", label))
            for label in ("0", "120", "0" * 30 + "12")
        ]
        invalid_labels = ["", "-1", "+1", "121", "1.0", "seven", " 1", "٣", "9" * 30]
        cases += [
            ("bad_label", make_csv_line("b.jpg", label, values=["nan"]))
            for label in invalid_labels
        ]
    return cases


def line_rows(lines) -> list[tuple]:
    return [
        (2**33 + 7 * i, f"export_{i % 2}.csv", text) for i, text in enumerate(lines)
    ]


def make_settings_text(**overrides) -> str:
    """Return the default settings as JSON with overrides applied; pass ``...`` to omit a key."""
    defaults = {
        "HOME": "/lab/",
        "TRAIN_DATA_PATH": "in/",
        "TEST_DATA_PATH": "new",
        "MODEL_PATH": "model/",
        "SUBMISSION_PATH": "",
        "SEED": 5,
    }
    return json.dumps(
        {k: v for k, v in (defaults | overrides).items() if v is not ...}, indent=1
    )


def edge_case_settings() -> list[tuple[int | None, str | None]]:
    """Return (expected seed, settings text) pairs; the seed is None for invalid settings."""
    valid_json = make_settings_text()
    invalid_seeds = [..., None, True, 5.0, 1e30, [5], 2**63]
    invalid_seeds += ["", "5.0", " 5", "5\n", "1e3", "٣", str(2**63)]
    return [
        (5, valid_json),
        (5, f" \n{valid_json}\n"),
        (-7, make_settings_text(SEED="-007")),
        (7, make_settings_text(SEED="+7", HOME='/sø "lab"\\')),
        (2**63 - 1, make_settings_text(SEED=2**63 - 1, TRAIN_DATA_PATH="other/")),
        (-(2**63), make_settings_text(SEED=-(2**63))),
        (5, make_settings_text(NOTES={"HOME": 1, "deep": [[{"SEED": "x"}]]}, home=3)),
        (9, valid_json[:-1] + ', "SEED": 9}'),
        (5, '{"HOME": 1,' + valid_json[1:]),
        (None, valid_json[:-1] + ', "HOME": null}'),
        *[(None, make_settings_text(SEED=seed)) for seed in invalid_seeds],
        *[
            (None, make_settings_text(MODEL_PATH=path))
            for path in (..., None, 7, ["a"], {"a": "b"})
        ],
        *[
            (None, text)
            for text in (
                None,
                "",
                "null",
                "5",
                f"[{valid_json}]",
                valid_json[:-1],
                valid_json[:40],
            )
        ],
        *[
            (None, valid_json + suffix)
            for suffix in (
                "x",
                "]",
                "}",
                valid_json,
                "," + valid_json,
                ',{"SEED":"a"}]',
            )
        ],
        (None, valid_json.lower()),
        (None, valid_json.replace('"', "'")),
    ]


def history_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    nan, inf = float("nan"), float("inf")
    runs = [
        {1: 2.0},
        dict.fromkeys(range(1, 30), 1.5),
        dict.fromkeys(range(1, 22), 1.5),
        {1: None, 2: nan, 3: inf, 21: nan, 25: 0.1},
        {1: 3.0, 40: 2.0, 61: 2.0, 62: 0.5},
        {epoch: 1 / epoch for epoch in (1, 2, 2999, 3000, 3001, 4096, 9000, 2**30)},
        {1: nan, 2: 1.5, 3: None, 4: 1.5},
        {5: inf},
        {1: 0.0, 2: -0.0, 3: -inf, 4: -inf},
        *[
            dict(enumerate(rng.normal(0, 1, 150).cumsum().tolist(), 1))
            for _ in range(4)
        ],
    ]
    rows = [
        (run, epoch, 1.0, loss, NOON)
        for run, losses in enumerate(runs)
        for epoch, loss in losses.items()
    ]
    return [
        rows[i] for i in rng.permutation([*range(len(rows)), *range(0, len(rows), 5)])
    ]


def score_rows() -> list[tuple]:
    rng = np.random.default_rng(4)

    def zero_pad(*values):
        return [*values, *[0.0] * (121 - len(values))]

    return [
        *[
            (i % 3, f"{i}.jpg", i % 7, rng.dirichlet([0.1] * 121).tolist())
            for i in range(60)
        ],
        *[(3, "twice.jpg", 0, zero_pad(1.0))] * 2,
        (3, 'a, "b".jpg', 2, zero_pad(0.0, 0.5, 0.5)),
        (3, "line\nbreak.jpg", 120, zero_pad()),
        (3, " padded ", 1, zero_pad(2.0**-16, 3 * 2.0**-16, 1e-45, 0.1)),
        (3, "", None, zero_pad(0.3)),
        (3, "c.jpg", 121, zero_pad(0.3)),
        (3, "c.jpg", -1, zero_pad(0.3)),
        *[
            (4, "d.jpg", 1, values)
            for values in (None, [], [1.0], zero_pad() + [0.0], [None] * 121)
        ],
        *[
            (4, "d.jpg", 1, zero_pad(0.5, value))
            for value in (None, float("nan"), -0.1, 1.5)
        ],
    ]
