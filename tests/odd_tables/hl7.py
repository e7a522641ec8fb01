"""Synthetic HL7 v2 files with edge cases in separators, escapes, timestamps and framing."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from datetime import timedelta
from random import Random

from millrace.instants import to_utc

DEFAULT_SEPARATORS = "|^~\\&"
SEPARATORS = (*[DEFAULT_SEPARATORS] * 4, "#$*!@", "^|&~\\", ".+?[(", "§é€¬😀")
TIMES = (
    *(
        "2025",
        "202503",
        "20250309023000",
        "20250301101010.1234-0330",
        "(202503011010+0530)",
    ),
    *(
        "20250230",
        "2025030",
        "2025-03-01",
        "20250301240000",
        "19000101",
        "20250301~20250302",
    ),
)
VALUES = (
    *(
        "",
        "",
        "NM",
        "NM",
        "0",
        "7",
        "-1.50",
        "1e3",
        "x^y",
        "^^",
        "~",
        "a&b^c&d^e^f&g^h^^L",
    ),
    *("~a^b~~^c", "\\F\\\\S\\\\R\\\\T\\", "\\E\\F\\E\\^\\H\\b\\N\\"),
    *("\\X0D\\ \\.br\\", "\\H\\", " é "),
)
SEGMENT_NAMES = (
    *("PID", "PV1", "OBR", "OBX", "OBX", "OBX", " obx "),
    *("ZPD", "z1", "NTE", "PIDX", "XYZ"),
)
INVALID_PAYLOADS = (
    None,
    "",
    " \r\n",
    "PID|1",
    "MSH",
    "FHS|^~\\&\rFTS|0",
    "not base64!",
)


def hl7_files(random: Random) -> Iterator[dict]:
    texts = [
        *INVALID_PAYLOADS,
        "MSH|\rPID|1||a^b",
        "MSH\rPID|1\rMSH|^~\\&\rZZZ",
        "\n msh|^~\\&|x\rOBX ",
    ]
    texts += [_generate_file(random) for _ in range(120)]
    payloads = [(text, False) for text in texts] + [
        ("not base64!", True),
        ("/w==", True),
    ]
    payloads += [
        (base64.b64encode(text.encode()).decode(), True) for text in texts[1::4]
    ]
    for index, (payload, is_base64) in enumerate(payloads):
        offset_seconds = random.choice([0, 86_398, 86_399, 86_400, 90 * 86_400])
        yield {
            "file_name": f"in/{index}{random.choice(['.hl7'] * 8 + ['.HL7', '.hl7.tmp'])}",
            "payload": payload,
            "is_base64": is_base64,
            "create_time": to_utc("2025-03-01") + timedelta(seconds=offset_seconds),
        }


def _generate_file(random: Random) -> str:
    lines = random.choice([[], ["FHS|^~\\&", "BHS|^~\\&"], ["OBX|before any header"]])
    for _ in range(random.randint(1, 3)):
        lines += _generate_message(random) + random.choice([[], ["", "  "], ["BTS|1"]])
    return random.choice(["\r", "\n", "\r\n"]).join(lines)


def _generate_message(random: Random) -> list[str]:
    message_type = random.choice(["ORU^R01", "ORU^R01", "ADT^A\\T\\1", "oru", ""])
    control_id = random.choice(["", *(f"C{number}" for number in range(90))])
    sender = "|".join(random.choices(VALUES, k=2))
    segments = [
        f"MSH|^~\\&|{sender}|||{random.choice(TIMES)}||{message_type}|{control_id}|P|2.5^x"
    ]
    for name in random.choices(SEGMENT_NAMES, k=random.randint(0, 9)):
        fields = random.choices(VALUES * 2 + TIMES, k=random.choice([0, 3, 15, 15, 46]))
        segments.append("|".join([name, *fields]))
    separator_map = str.maketrans(DEFAULT_SEPARATORS, random.choice(SEPARATORS))
    return [segment.translate(separator_map) for segment in segments]
