"""CSV and JSON options that preserve microsecond UTC timestamps regardless of session settings."""

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CSV_OPTIONS = {**JSON_OPTIONS, "header": "true"}
