SELECT * FROM $parsed_export
