SELECT kind, code, label FROM lookup_codes
