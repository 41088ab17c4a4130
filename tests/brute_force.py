"""A character-by-character reference parser for source files, used to verify the Spark loaders."""

import io
import re
import unicodedata
import zipfile
from dataclasses import dataclass, field
from pathlib import PurePosixPath

import pyarrow.parquet as pq

from spokehouse.schemas import TRIP_COLUMNS


@dataclass
class ParsedFile:
    name: str
    month: str | None
    status: str
    csv_name: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[list[str | None]] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        decomposed = [unicodedata.normalize("NFD", name) for name in self.header]
        unaccented = [re.sub("[\u0300-\u036f]", "", name) for name in decomposed]
        return [
            re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in unaccented
        ]

    @property
    def is_sound(self) -> bool:
        known_columns = set(self.columns) & set(TRIP_COLUMNS)
        return self.status == "ok" and len(known_columns) == len(self.header)

    @property
    def rows(self) -> list[dict]:
        defaults = {"source_month": self.month, **dict.fromkeys(TRIP_COLUMNS)}
        columns = self.columns
        return [
            defaults | dict(zip(columns, record, strict=True))
            for record in self.records
        ]


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def archives(data_dir: str) -> list[ParsedFile]:
    rows = read_table(data_dir, "trip_archives")
    return [_parse_archive(row["file_name"], row["file_bytes"]) for row in rows]


def csv_files(data_dir: str) -> list[ParsedFile]:
    rows = read_table(data_dir, "trip_csv_files")
    return [
        _parse_csv(row["file_name"], row["source_month"], None, row["file_text"])
        for row in rows
    ]


def archive_rows(data_dir: str, first_month: str, last_month: str) -> list[dict]:
    """Return the records of all valid archives in an inclusive month range."""
    files = [
        file
        for file in archives(data_dir)
        if file.is_sound and first_month <= file.month <= last_month
    ]
    return [row for file in files for row in file.rows]


def _parse_archive(name: str, content: bytes) -> ParsedFile:
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])-.*\.zip", name):
        return ParsedFile(name, None, "ignored")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return ParsedFile(name, name[:6], "bad_zip")
    members = [
        str(path)
        for path in map(PurePosixPath, archive.namelist())
        if path.suffix.lower() == ".csv"
        and "__MACOSX" not in path.parts
        and path.name[0] != "."
    ]
    if len(members) != 1:
        return ParsedFile(name, name[:6], "several_csv" if members else "no_csv")
    try:
        return _parse_csv(name, name[:6], members[0], archive.read(members[0]).decode())
    except UnicodeDecodeError:
        return ParsedFile(name, name[:6], "not_utf8", members[0])


def _parse_csv(name: str, month: str, csv_name: str | None, text: str) -> ParsedFile:
    records, fields, in_quotes = [], [""], False
    for character in text.removeprefix("\ufeff").replace("\r\n", "\n") + "\n":
        in_quotes ^= character == '"'
        if in_quotes or character not in ",\n":
            fields[-1] += character
        elif character == ",":
            fields.append("")
        else:
            if fields != [""]:
                records.append([_parse_field(raw_field) for raw_field in fields])
            fields = [""]
    if not records:
        return ParsedFile(name, month, "no_header", csv_name)
    is_malformed = in_quotes or len({len(record) for record in records}) > 1
    header = [column_name or "" for column_name in records[0]]
    return ParsedFile(
        name, month, "ragged" if is_malformed else "ok", csv_name, header, records[1:]
    )


def _parse_field(text: str) -> str | None:
    return text[1:-1].replace('""', '"') if text.startswith('"') else text or None
