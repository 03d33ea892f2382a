"""Declared schema and constraints of the shop's raw tables.

Each `TableSpec` carries the Spark `StructType` a table is read with plus the
relational rules the original store enforced (NOT NULL, text lengths, primary,
unique and foreign keys, column defaults). Readers, data-quality checks and
bulk loads all derive their behaviour from these specs, so a rule is stated
once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()

INT32_MIN = -2147483648
INT32_MAX = 2147483647


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...] = ("id",)
    nullable: frozenset[str] = frozenset()
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    # Part of the relational shop schema (checked by the quality rules);
    # the web form log is an input feed, not a store table.
    store_table: bool = True

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [n for n in self.column_names if n not in self.nullable]

    @property
    def long_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, T.LongType)]


ROLE = TableSpec(
    "shop_role",
    (("id", LONG), ("name", STR)),
    lengths={"name": 30},
    unique=("name",),
)

PERMISSION = TableSpec(
    "shop_permission",
    (("id", LONG), ("code", STR), ("name", STR)),
    lengths={"code": 30, "name": 30},
    unique=("code", "name"),
)

ROLE_PERMISSION = TableSpec(
    "shop_role_permission",
    (("role_id", LONG), ("permission_id", LONG)),
    primary_key=("role_id", "permission_id"),
    foreign_keys=(
        ForeignKey("role_id", "shop_role"),
        ForeignKey("permission_id", "shop_permission"),
    ),
)

ADMIN = TableSpec(
    "shop_admin",
    (
        ("id", LONG), ("password", STR), ("email", STR), ("name", STR), ("phone", STR),
        ("role_id", LONG), ("status", STR), ("created_at", TS), ("updated_at", TS),
    ),
    nullable=frozenset({"name", "phone", "role_id"}),
    lengths={"password": 500, "email": 100, "name": 30, "phone": 30, "status": 30},
    unique=("email",),
    foreign_keys=(ForeignKey("role_id", "shop_role"),),
    defaults={"status": "enabled"},
)

MEMBER = TableSpec(
    "shop_member",
    (
        ("id", LONG), ("password", STR), ("email", STR), ("name", STR), ("phone", STR),
        ("region", STR), ("locality", STR), ("address", STR), ("status", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    nullable=frozenset({"name", "phone", "region", "locality", "address"}),
    lengths={
        "password": 500, "email": 100, "name": 30, "phone": 30, "region": 30,
        "locality": 30, "address": 100, "status": 30,
    },
    unique=("email",),
    defaults={"status": "enabled"},
)

CATEGORY = TableSpec(
    "shop_category",
    (("id", LONG), ("name", STR)),
    lengths={"name": 100},
)

PRODUCT = TableSpec(
    "shop_product",
    (
        ("id", LONG), ("category_id", LONG), ("name", STR), ("price", LONG), ("stock", LONG),
        ("description", STR), ("status", STR), ("recommended", BOOL), ("is_deleted", BOOL),
        ("created_at", TS), ("updated_at", TS),
    ),
    nullable=frozenset({"category_id", "description"}),
    lengths={"name": 100, "description": 2000, "status": 30},
    foreign_keys=(ForeignKey("category_id", "shop_category"),),
    defaults={"price": 100, "stock": 0, "status": "unlisted", "recommended": False, "is_deleted": False},
)

IMAGE = TableSpec(
    "shop_image",
    (
        ("id", LONG), ("product_id", LONG), ("description", STR), ("url", STR),
        ("sort_order", LONG), ("is_primary", BOOL),
    ),
    nullable=frozenset({"product_id", "description", "url", "sort_order"}),
    lengths={"description": 100, "url": 500},
    foreign_keys=(ForeignKey("product_id", "shop_product"),),
    defaults={"is_primary": False},
)

ORDER = TableSpec(
    "shop_order",
    (
        ("id", LONG), ("member_id", LONG), ("rcpt_name", STR), ("rcpt_phone", STR),
        ("rcpt_region", STR), ("rcpt_locality", STR), ("rcpt_address", STR), ("total", LONG),
        ("pay_status", STR), ("ship_status", STR), ("is_deleted", BOOL), ("created_at", TS),
        ("updated_at", TS),
    ),
    lengths={
        "rcpt_name": 30, "rcpt_phone": 30, "rcpt_region": 30, "rcpt_locality": 30,
        "rcpt_address": 100, "pay_status": 30, "ship_status": 30,
    },
    foreign_keys=(ForeignKey("member_id", "shop_member"),),
    defaults={"pay_status": "unpaid", "ship_status": "pending", "is_deleted": False},
)

ORDER_ITEM = TableSpec(
    "shop_order_item",
    (("order_id", LONG), ("product_id", LONG), ("name", STR), ("qty", LONG), ("price", LONG)),
    primary_key=("order_id", "product_id"),
    lengths={"name": 100},
    foreign_keys=(
        ForeignKey("order_id", "shop_order"),
        ForeignKey("product_id", "shop_product"),
    ),
)

MESSAGE = TableSpec(
    "shop_message",
    (
        ("id", LONG), ("inquiry_id", LONG), ("sender_type", STR), ("admin_id", LONG),
        ("content", STR), ("created_at", TS),
    ),
    nullable=frozenset({"admin_id"}),
    lengths={"sender_type": 30, "content": 2000},
    foreign_keys=(ForeignKey("admin_id", "shop_admin"),),
)

WEB_FORM = TableSpec(
    "shop_web_form",
    (
        ("seq", LONG), ("posted_at", TS), ("form", STR), ("email", STR), ("password", STR),
        ("password_ok", BOOL), ("name", STR), ("phone", STR), ("region", STR),
        ("locality", STR), ("address", STR), ("role_name", STR), ("price", STR),
        ("category_id", STR), ("images", T.ArrayType(STR, True)), ("admin_id", LONG),
    ),
    primary_key=("seq",),
    store_table=False,
)

CART = TableSpec(
    "shop_cart",
    (("member_id", LONG), ("product_id", LONG), ("qty", LONG), ("updated_at", TS)),
    primary_key=("member_id", "product_id"),
    foreign_keys=(ForeignKey("member_id", "shop_member"), ForeignKey("product_id", "shop_product")),
    store_table=False,
)

INQUIRY = TableSpec(
    "shop_inquiry",
    (
        ("id", LONG), ("member_id", LONG), ("member_read", BOOL), ("admin_read", BOOL),
        ("status", STR), ("created_at", TS), ("updated_at", TS),
    ),
    lengths={"status": 30},
    foreign_keys=(ForeignKey("member_id", "shop_member"),),
    store_table=False,
)

UPLOAD = TableSpec(
    "shop_upload",
    (("id", LONG), ("name", STR), ("content", T.BinaryType()), ("saved_at", TS)),
    store_table=False,
)

EDIT = TableSpec(
    "shop_edit",
    (
        ("seq", LONG), ("posted_at", TS), ("admin_id", LONG), ("product_id", LONG), ("order_id", LONG),
        ("member_id", LONG), ("field", STR), ("value", STR),
    ),
    primary_key=("seq",),
    store_table=False,
)

ALL_TABLES: tuple[TableSpec, ...] = (
    ROLE, PERMISSION, ROLE_PERMISSION, ADMIN, CATEGORY, MEMBER, PRODUCT, IMAGE,
    ORDER, ORDER_ITEM, MESSAGE, WEB_FORM,
)
# Carts, inquiries, the upload folder and the edit log: read by single jobs,
# not covered by the table scan and the quality rules.
WORK_TABLES: tuple[TableSpec, ...] = (CART, INQUIRY, UPLOAD, EDIT)
SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES + WORK_TABLES}
STORE_TABLES: tuple[TableSpec, ...] = tuple(s for s in ALL_TABLES if s.store_table)

# Allowed values of the status and type columns, compared exactly.
STATUS_DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("shop_admin", "status", ("enabled", "disabled")),
    ("shop_member", "status", ("enabled", "disabled")),
    ("shop_product", "status", ("enabled", "unlisted")),
    ("shop_order", "pay_status", ("paid", "unpaid")),
    ("shop_order", "ship_status", ("pending", "shipped")),
    ("shop_message", "sender_type", ("member", "admin")),
    ("shop_web_form", "form", ("register", "login", "admin_login", "product_add", "admin_setup")),
)
