SELECT session_id, opened AS session_start, closed AS session_end, length_seconds FROM session_facts
