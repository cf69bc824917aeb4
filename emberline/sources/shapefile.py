"""Polygon shapefiles as a Spark data source, for reading and writing layers.

Implements the ESRI Shapefile Technical Description (1998) for what outline
tables need: polygon (type 5) and null (type 0) shapes, the ``.shx`` record
index, the dBASE ``.dbf`` attribute table and a ``.cpg`` file declaring the
text encoding. It plugs into Spark through the Python Data Source API, so
``spark.read.format("shapefile").load(path)`` and
``df.write.format("shapefile")`` work like built-in formats:

* Reading: ``path`` is a ``.shp`` file or a folder of layers. Each layer is
  split into partitions by record range using its ``.shx`` index, and
  executors decode their own ranges. The schema is the ``.dbf`` fields plus
  ``geometry`` (``array<array<struct<x:double,y:double>>>``, one list of
  points per ring).
* Writing: every task writes its rows as one layer ``part-<n>``; the files
  are staged under a hidden name and renamed when the task finishes, and
  removed again if the job aborts. ``write_shapefile`` joins these layers
  to one, refuses an existing path, finds the geometry column by type and
  shortens field names to the format's 10 characters.

Files go through ``pyarrow.fs``, so paths may be local, HDFS or object
storage as long as every executor can reach them.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import struct
import uuid
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from emberline.session import file_system, fresh_path, qualified, ship_package

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
OUTLINE = ArrayType(ArrayType(POINT))

FILE_CODE = 9994
VERSION = 1000
NULL_SHAPE = 0
POLYGON = 5
HEADER_BYTES = 100
MAX_FIELD_NAME = 10
MAX_TEXT_BYTES = 254
INT_WIDTH = 20
REAL_WIDTH = 24
REAL_DECIMALS = 15


# ---------------------------------------------------------------- file system

#: The files of a layer that the reader uses.
LAYER_SUFFIXES = (".shp", ".shx", ".dbf", ".cpg")


def path_exists(path: str) -> bool:
    fs, p = file_system(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def _read_bytes(fs: pafs.FileSystem, path: str, offset: int = 0, length: int | None = None) -> bytes:
    with fs.open_input_file(path) as f:
        f.seek(offset)
        return f.read() if length is None else f.read(length)


def _write_bytes(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    with fs.open_output_stream(path) as f:
        f.write(data)


def _layers(path: str) -> list[str]:
    """Base paths (without extension) of the layers at ``path``."""
    fs, p = file_system(path)
    info = fs.get_file_info(p)
    prefix = path[: len(path) - len(p)]
    if info.type == pafs.FileType.File:
        return [path[:-4]] if path.lower().endswith(".shp") else []
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(path)
    found = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    names = sorted(
        f.path for f in found if f.type == pafs.FileType.File and f.base_name.lower().endswith(".shp")
        and not f.base_name.startswith((".", "_"))
    )
    return [prefix + n[:-4] for n in names]


# ---------------------------------------------------------------- dBASE table


def _dbf_fields(data: bytes) -> tuple[list[tuple[str, str, int, int]], int, int, int]:
    """Field list ``(name, type, length, decimals)``, record count, header and record length."""
    count, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and data[pos] != 0x0D:
        raw = data[pos : pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        fields.append((name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    return fields, count, header_len, record_len


def _spark_type(kind: str, decimals: int) -> DataType:
    if kind in ("N", "F"):
        return LongType() if decimals == 0 and kind == "N" else DoubleType()
    if kind == "L":
        return BooleanType()
    if kind == "D":
        return DateType()
    return StringType()


def _decode_value(raw: bytes, kind: str, decimals: int, encoding: str):
    if kind == "C":
        return raw.decode(encoding, "replace").rstrip(" ")
    text = raw.decode("ascii", "replace").strip()
    if not text or set(text) == {"*"}:
        return None
    if kind in ("N", "F"):
        if kind == "N" and decimals == 0:
            try:
                return int(text)
            except ValueError:
                return int(float(text))
        return float(text)
    if kind == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper()[:1])
    if kind == "D":
        try:
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
        except ValueError:
            return None
    return text


def _encoding(fs: pafs.FileSystem, base: str) -> str:
    cpg = base + ".cpg"
    if fs.get_file_info(cpg).type == pafs.FileType.File:
        name = _read_bytes(fs, cpg).decode("ascii", "replace").strip()
        return name or "utf-8"
    return "utf-8"


# ---------------------------------------------------------------- shapes


def _decode_polygon(content: bytes):
    (shape_type,) = struct.unpack("<i", content[:4])
    if shape_type == NULL_SHAPE:
        return None
    if shape_type not in (POLYGON, 15, 25):
        raise ValueError(f"unsupported shape type {shape_type}; only polygons are read")
    num_parts, num_points = struct.unpack("<ii", content[36:44])
    parts = list(struct.unpack(f"<{num_parts}i", content[44 : 44 + 4 * num_parts]))
    start = 44 + 4 * num_parts
    coords = struct.unpack(f"<{2 * num_points}d", content[start : start + 16 * num_points])
    bounds = parts + [num_points]
    return [
        [(coords[2 * i], coords[2 * i + 1]) for i in range(bounds[k], bounds[k + 1])] for k in range(num_parts)
    ]


def _encode_polygon(rings) -> tuple[bytes, tuple[float, float, float, float] | None]:
    if not rings:
        return struct.pack("<i", NULL_SHAPE), None
    points = [(p[0], p[1]) for ring in rings for p in ring]
    if not points:
        return struct.pack("<i", NULL_SHAPE), None
    xs = [p[0] for p in points]
    ys = [p[1] for p in points]
    box = (min(xs), min(ys), max(xs), max(ys))
    parts, n = [], 0
    for ring in rings:
        parts.append(n)
        n += len(ring)
    body = struct.pack("<i4d2i", POLYGON, *box, len(rings), len(points))
    body += struct.pack(f"<{len(parts)}i", *parts)
    body += struct.pack(f"<{2 * len(points)}d", *[c for p in points for c in p])
    return body, box


def _main_header(shape_type: int, length_words: int, box) -> bytes:
    box = box or (0.0, 0.0, 0.0, 0.0)
    return struct.pack(">7i", FILE_CODE, 0, 0, 0, 0, 0, length_words) + struct.pack(
        "<2i8d", VERSION, shape_type, *box, 0.0, 0.0, 0.0, 0.0
    )


# ---------------------------------------------------------------- reader


class _LayerRange(InputPartition):
    def __init__(self, base: str, first: int, stop: int):
        super().__init__((base, first, stop))
        self.base, self.first, self.stop = base, first, stop


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, records_per_partition: int):
        self.path = path
        self.schema = schema
        self.records_per_partition = records_per_partition

    def partitions(self):
        out = []
        for base in _layers(self.path):
            fs, p = file_system(base)
            shx_len = fs.get_file_info(p + ".shx").size
            count = max(0, (shx_len - HEADER_BYTES) // 8)
            for first in range(0, count, self.records_per_partition):
                out.append(_LayerRange(base, first, min(count, first + self.records_per_partition)))
        return out or [_LayerRange("", 0, 0)]

    def read(self, partition: _LayerRange) -> Iterator[tuple]:
        if partition.stop <= partition.first:
            return
        fs, base = file_system(partition.base)
        index = _read_bytes(fs, base + ".shx", HEADER_BYTES + 8 * partition.first, 8 * (partition.stop - partition.first))
        head = _read_bytes(fs, base + ".dbf", 0, 32)
        (header_len, record_len) = struct.unpack("<HH", head[8:12])
        fields, _, _, _ = _dbf_fields(_read_bytes(fs, base + ".dbf", 0, header_len))
        encoding = _encoding(fs, base)
        wanted = [f.name for f in self.schema.fields]
        rows_dbf = _read_bytes(
            fs, base + ".dbf", header_len + record_len * partition.first, record_len * (partition.stop - partition.first)
        )
        with fs.open_input_file(base + ".shp") as shp:
            for i in range(partition.stop - partition.first):
                offset_words, length_words = struct.unpack(">ii", index[8 * i : 8 * i + 8])
                rec = rows_dbf[i * record_len : (i + 1) * record_len]
                if rec[:1] == b"*":
                    continue
                values = {}
                pos = 1
                for name, kind, length, decimals in fields:
                    values[name] = _decode_value(rec[pos : pos + length], kind, decimals, encoding)
                    pos += length
                shp.seek(offset_words * 2 + 8)
                values["geometry"] = _decode_polygon(shp.read(length_words * 2))
                yield tuple(values.get(n) for n in wanted)


# ---------------------------------------------------------------- writer


def _field_names(names: list[str]) -> list[str]:
    """Names cut to 10 characters; a clash gets a numeric suffix."""
    out: list[str] = []
    used: set[str] = set()
    for name in names:
        short = name[:MAX_FIELD_NAME]
        k = 1
        while short.upper() in used:
            tail = str(k)
            short = name[: MAX_FIELD_NAME - len(tail)] + tail
            k += 1
        used.add(short.upper())
        out.append(short)
    return out


def _dbf_kind(t: DataType) -> tuple[str, int, int]:
    if isinstance(t, (LongType, IntegerType, ShortType, ByteType)):
        return "N", INT_WIDTH, 0
    if isinstance(t, (DoubleType, FloatType)):
        return "N", REAL_WIDTH, REAL_DECIMALS
    if isinstance(t, BooleanType):
        return "L", 1, 0
    if isinstance(t, DateType):
        return "D", 8, 0
    return "C", 0, 0


def _encode_value(v, kind: str, width: int) -> bytes:
    if v is None:
        return b" " * width
    if kind == "C":
        return str(v).encode("utf-8")[:width].ljust(width, b" ")
    if kind == "N":
        text = str(int(v)) if isinstance(v, (int, bool)) else repr(float(v))
        return text.encode("ascii").rjust(width, b" ")[:width]
    if kind == "L":
        return b"T" if v else b"F"
    if kind == "D":
        return v.strftime("%Y%m%d").encode("ascii")
    return str(v).encode("utf-8")[:width].ljust(width, b" ")


class _Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class ShapefileWriter(DataSourceWriter):
    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema
        geo = [f.name for f in schema.fields if f.dataType == OUTLINE]
        if len(geo) != 1:
            raise ValueError("a shapefile layer needs exactly one outline column of type array<array<struct<x,y>>>")
        self.geometry = geo[0]
        self.attributes = [f for f in schema.fields if f.name != self.geometry]
        self.names = _field_names([f.name for f in self.attributes])

    def write(self, iterator) -> _Written:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        kinds = [_dbf_kind(f.dataType) for f in self.attributes]
        shapes, records, box = [], [], None
        text_width = [1] * len(kinds)
        for row in iterator:
            body, b = _encode_polygon(row[self.geometry])
            shapes.append(body)
            if b is not None:
                box = b if box is None else (min(box[0], b[0]), min(box[1], b[1]), max(box[2], b[2]), max(box[3], b[3]))
            values = [row[f.name] for f in self.attributes]
            records.append(values)
            for i, (kind, _, _) in enumerate(kinds):
                if kind == "C" and values[i] is not None:
                    size = len(str(values[i]).encode("utf-8"))
                    if size > MAX_TEXT_BYTES:
                        raise ValueError(f"column {self.attributes[i].name}: a shapefile holds at most {MAX_TEXT_BYTES} bytes of text, got {size}")
                    text_width[i] = max(text_width[i], size)
        widths = [text_width[i] if k[0] == "C" else k[1] for i, k in enumerate(kinds)]

        shp, shx = bytearray(), bytearray()
        offset = HEADER_BYTES // 2
        for n, body in enumerate(shapes, start=1):
            shx += struct.pack(">ii", offset, len(body) // 2)
            shp += struct.pack(">ii", n, len(body) // 2) + body
            offset += 4 + len(body) // 2
        shape_type = POLYGON if box is not None or not shapes else NULL_SHAPE
        shp_bytes = _main_header(shape_type, (HEADER_BYTES + len(shp)) // 2, box) + bytes(shp)
        shx_bytes = _main_header(shape_type, (HEADER_BYTES + len(shx)) // 2, box) + bytes(shx)

        today = dt.date.today()
        header_len = 32 + 32 * len(kinds) + 1
        record_len = 1 + sum(widths)
        dbf = bytearray(
            struct.pack("<4BIHH20x", 3, today.year - 1900, today.month, today.day, len(records), header_len, record_len)
        )
        for name, (kind, _, decimals), width in zip(self.names, kinds, widths):
            dbf += struct.pack("<11sc4xBB14x", name.encode("ascii", "replace"), kind.encode("ascii"), width, decimals)
        dbf += b"\x0d"
        for values in records:
            dbf += b" " + b"".join(_encode_value(v, k[0], w) for v, k, w in zip(values, kinds, widths))
        dbf += b"\x1a"

        fs, base_dir = file_system(self.path)
        fs.create_dir(base_dir, recursive=True)
        stem = f"part-{part:05d}"
        staged = f"{base_dir}/.{stem}-{uuid.uuid4().hex[:8]}"
        files = []
        for ext, data in ((".shp", shp_bytes), (".shx", shx_bytes), (".dbf", bytes(dbf)), (".cpg", b"UTF-8")):
            _write_bytes(fs, staged + ext, data)
        for ext in (".shp", ".shx", ".dbf", ".cpg"):
            fs.move(staged + ext, f"{base_dir}/{stem}{ext}")
            files.append(f"{base_dir}/{stem}{ext}")
        return _Written(files)

    def abort(self, messages) -> None:
        fs, _ = file_system(self.path)
        for m in messages:
            for f in getattr(m, "files", []) or []:
                if fs.get_file_info(f).type == pafs.FileType.File:
                    fs.delete_file(f)


# ---------------------------------------------------------------- joined layers


def _joined_shapes(fs: pafs.FileSystem, bases: list[str], suffix: str) -> Iterator[bytes]:
    """The ``.shp`` or ``.shx`` file of all layers in a row: a header, then each layer's records, numbered and placed anew."""
    sizes = [(fs.get_file_info(b + ".shp").size - HEADER_BYTES, (fs.get_file_info(b + ".shx").size - HEADER_BYTES) // 8) for b in bases]
    heads = [struct.unpack("<i4d", _read_bytes(fs, b + ".shp", 32, 36)) for b, (_, count) in zip(bases, sizes) if count]
    boxes = [box for kind, *box in heads if kind == POLYGON]
    box = [f(values) for f, values in zip((min, min, max, max), zip(*boxes))]
    length = sum(size if suffix == ".shp" else 8 * count for size, count in sizes)
    yield _main_header(POLYGON if boxes or not heads else NULL_SHAPE, (HEADER_BYTES + length) // 2, box)
    number, moved = 1, 0
    for base, (size, count) in zip(bases, sizes):
        index = np.frombuffer(_read_bytes(fs, base + ".shx", HEADER_BYTES), ">i4").reshape(-1, 2).copy()
        if suffix == ".shp":
            # All parts of a record are a multiple of 4 bytes long; the index counts in units of 2.
            shapes = np.frombuffer(_read_bytes(fs, base + ".shp", HEADER_BYTES), ">i4").copy()
            shapes[(index[:, 0] - HEADER_BYTES // 2) // 2] = np.arange(number, number + count)
            yield shapes.tobytes()
        else:
            index[:, 0] += moved
            yield index.tobytes()
        number, moved = number + count, moved + size // 2


def _joined_attributes(fs: pafs.FileSystem, bases: list[str]) -> Iterator[bytes]:
    """The ``.dbf`` file of all layers in a row, each field as wide as its widest one."""
    heads = []
    for base in bases:
        (header_len,) = struct.unpack("<H", _read_bytes(fs, base + ".dbf", 8, 2))
        heads.append(_read_bytes(fs, base + ".dbf", 0, header_len))
    layers = [_dbf_fields(head) for head in heads]
    widths = [max(same) for same in zip(*([length for _, _, length, _ in fields] for fields, *_ in layers))]
    head = bytearray(heads[0])
    head[4:8] = struct.pack("<I", sum(count for _, count, _, _ in layers))
    head[10:12] = struct.pack("<H", 1 + sum(widths))
    for i, width in enumerate(widths):
        head[32 + 32 * i + 16] = width
    yield bytes(head)
    for base, (fields, count, header_len, record_len) in zip(bases, layers):
        records = np.frombuffer(_read_bytes(fs, base + ".dbf", header_len, count * record_len), np.uint8).reshape(count, record_len)
        wide = np.full((count, 1 + sum(widths)), ord(" "), np.uint8)
        source = target = 1
        for (_, _, length, _), width in zip(fields, widths):
            wide[:, target : target + length] = records[:, source : source + length]
            source, target = source + length, target + width
        yield wide.tobytes()
    yield b"\x1a"


def _join_files(layers: str, path: str, suffix: str) -> tuple[str, str]:
    """Write one file of the layer at `path` from those in the folder `layers`; returns its hidden and its final name."""
    fs, folder = file_system(path)
    source, _ = file_system(layers)
    bases = [file_system(base)[1] for base in _layers(layers)]
    fs.create_dir(folder, recursive=True)
    staged = f"{folder}/.part-00000-{uuid.uuid4().hex[:8]}{suffix}"
    if suffix == ".cpg":
        pieces = iter([b"UTF-8"])
    else:
        pieces = _joined_attributes(source, bases) if suffix == ".dbf" else _joined_shapes(source, bases, suffix)
    with fs.open_output_stream(staged) as out:
        for piece in pieces:
            out.write(piece)
    return staged, f"{folder}/part-00000{suffix}"


def join_layers(spark: SparkSession, layers: str, path: str) -> None:
    """Join the layers in the folder `layers`, in order of their names, to a single one at `path`.

    Each file of the layer is put together by a task of its own, which holds one
    part at a time and only copies what is encoded already.
    """
    suffixes = spark.sparkContext.parallelize(LAYER_SUFFIXES, len(LAYER_SUFFIXES))
    files = suffixes.map(lambda suffix: _join_files(layers, path, suffix)).collect()
    fs, _ = file_system(path)
    for staged, final in files:
        fs.move(staged, final)


# ---------------------------------------------------------------- data source


class ShapefileDataSource(DataSource):
    """``format("shapefile")``: polygon layers with their attribute tables.

    Read options: ``path``; ``recordsPerPartition`` (default 10000).
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self):
        bases = _layers(self.options["path"])
        if not bases:
            return StructType([StructField("geometry", OUTLINE)])
        fs, base = file_system(bases[0])
        head = _read_bytes(fs, base + ".dbf", 0, 32)
        (header_len,) = struct.unpack("<H", head[8:10])
        fields, _, _, _ = _dbf_fields(_read_bytes(fs, base + ".dbf", 0, header_len))
        return StructType(
            [StructField(n, _spark_type(k, d)) for n, k, _, d in fields] + [StructField("geometry", OUTLINE)]
        )

    def reader(self, schema: StructType) -> ShapefileReader:
        per = int(self.options.get("recordsPerPartition", 10000))
        return ShapefileReader(self.options["path"], schema, per)

    def writer(self, schema: StructType, overwrite: bool) -> ShapefileWriter:
        return ShapefileWriter(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Make ``format("shapefile")`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(ShapefileDataSource)


def unpack_layers(spark: SparkSession, path: str) -> str:
    """Unpack the layers of a zip into a new folder that all executors see; ``ValueError`` when it holds none."""
    target = qualified(spark, fresh_path(spark, "layers"))
    fs, packed = file_system(qualified(spark, path))
    to, folder = file_system(target)
    to.create_dir(folder, recursive=True)
    layers = 0
    with fs.open_input_file(packed) as content, zipfile.ZipFile(content) as archive:
        for member in archive.namelist():
            stem, suffix = os.path.splitext(member)
            if suffix.lower() in LAYER_SUFFIXES and not member.startswith("__MACOSX/"):
                layers += suffix.lower() == ".shp"
                name = stem.replace("/", "_") + suffix.lower()
                with archive.open(member) as source, to.open_output_stream(f"{folder}/{name}") as copy:
                    shutil.copyfileobj(source, copy)
    if not layers:
        raise ValueError(f"no shapefile layer in {path}")
    return target


def read_shapefile(spark: SparkSession, path: str, records_per_partition: int = 10000) -> DataFrame:
    """Read a polygon layer, a folder of layers or a zip of layers as attributes plus ``geometry``."""
    register(spark)
    path = unpack_layers(spark, path) if path.lower().endswith(".zip") else qualified(spark, path)
    return (
        spark.read.format("shapefile")
        .option("recordsPerPartition", records_per_partition)
        .load(path)
    )


def write_shapefile(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as polygon shapefile layers at ``path``; fails when ``path`` exists.

    With ``single_file`` the rows become one layer: tasks encode them side by
    side, then the encoded parts are joined. The outline column is found by type.
    """
    spark = df.sparkSession
    path = qualified(spark, path)
    if path_exists(path):
        raise FileExistsError(f"output path already exists: {path}")
    register(spark)
    target = qualified(spark, fresh_path(spark, "layer-parts")) if single_file else path
    df.write.format("shapefile").mode("append").save(target)
    if single_file:
        join_layers(spark, target, path)
