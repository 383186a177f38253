SELECT event_id, readable, event, recipe_id, terms, device FROM log_rows
