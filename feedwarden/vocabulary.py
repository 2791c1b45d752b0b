"""Domain constants: contract types, drift types, severities and naming rules."""

# The types a contract may declare.
CONTRACT_TYPES = (
    "INT",
    "BIGINT",
    "FLOAT",
    "DOUBLE",
    "STRING",
    "BOOLEAN",
    "TIMESTAMP",
    "DATE",
    "BYTES",
    "NUMERIC",
)

# Drift types, in the order they are reported within a batch.
DRIFT_TYPES = ("type_change", "column_rename", "dropped_column", "new_column")

# Drift that removes a column name consumers rely on, and therefore requires a major version bump.
BREAKING_DRIFT_TYPES = ("column_rename", "dropped_column")

# Severities from least to most severe; only LOW drift is safe to heal without manual approval.
SEVERITIES = ("LOW", "MEDIUM", "HIGH")
SEVERITY_BY_DRIFT_TYPE = {
    "type_change": "MEDIUM",
    "column_rename": "MEDIUM",
    "dropped_column": "HIGH",
    "new_column": "LOW",
}

# The type change reported when a nullable field becomes required.
NULLABLE_TO_REQUIRED = ("NULLABLE", "REQUIRED")

# Overrides of the default MEDIUM severity: widening is lossless, narrowing can lose data.
SEVERITY_BY_TYPE_CHANGE = {
    ("INT", "BIGINT"): "LOW",
    ("INT", "STRING"): "LOW",
    ("BIGINT", "STRING"): "LOW",
    ("FLOAT", "DOUBLE"): "LOW",
    ("STRING", "INT"): "HIGH",
    ("STRING", "BIGINT"): "HIGH",
    ("STRING", "FLOAT"): "HIGH",
    ("STRING", "DOUBLE"): "HIGH",
    ("BIGINT", "INT"): "HIGH",
    ("DOUBLE", "FLOAT"): "HIGH",
    NULLABLE_TO_REQUIRED: "HIGH",
}

# A rename is reported under one field name: "old → new".
RENAME_SEPARATOR = " → "

# Drift is a repeat if its field appears in the vendor's last HISTORY_LENGTH events.
HISTORY_LENGTH = 5

# Validation patterns for names, versions and email addresses; each must match the entire string.
VENDOR_ID_PATTERN = r"[a-z0-9][a-z0-9_-]*"
FIELD_NAME_PATTERN = r"[a-z][a-z0-9_]*"
VERSION_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+"
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"

# Length limits of the contract model, in code points.
MAX_VENDOR_ID_LENGTH = 64
MAX_FIELD_NAME_LENGTH = 128
MAX_FIELD_DESCRIPTION_LENGTH = 512
MAX_CONTRACT_DESCRIPTION_LENGTH = 1024

INITIAL_VERSION = "1.0.0"
