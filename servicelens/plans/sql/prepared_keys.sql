-- Prepared incident rows with the text key that seeds their draws.
SELECT *, concat_ws(chr(1), coalesce(incident_id, chr(0)), coalesce(service, chr(0)), coalesce(text, chr(0)),
                    coalesce(CAST(label AS VARCHAR), chr(0))) AS k
FROM (@prepare_incident_text@)
