-- Pregnancy due dates in episode order, one per line.
SELECT person_id, array_to_string(list_transform(due_dates, lambda d: strftime(d, '%d/%m/%Y')), chr(10)) AS cell
FROM {pregnancy_episode_due_dates}
