-- relay_in messages with trailing commas removed and the remaining commas turned into pipes.
SELECT "partition", "offset", replace(regexp_replace(value, ',+$', ''), ',', '|') AS value
FROM topic_records WHERE topic = 'relay_in'
