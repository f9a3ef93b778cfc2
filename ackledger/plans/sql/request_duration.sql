-- uses: timed_log
SELECT sync_id, cdt, udt, elapsed AS duration_seconds, elapsed_text AS duration FROM timed_log
