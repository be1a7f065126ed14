-- Notes whose text holds a credential-shaped token, labelled by the first matching pattern.
SELECT note_id, asset_id, label FROM (
  SELECT note_id, asset_id, CASE
    WHEN regexp_matches(note_text, '-----BEGIN [A-Z ]*PRIVATE KEY-----') THEN 'private key block'
    WHEN regexp_matches(note_text, '\bAKIA[0-9A-Z]{16}\b') THEN 'AWS access key'
    WHEN regexp_matches(note_text, '\b(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9_]{30,}\b') THEN 'GitHub token'
    WHEN regexp_matches(note_text, '\bsk-[A-Za-z0-9]{32,}\b') THEN 'OpenAI-style secret key'
    WHEN regexp_matches(note_text, '\bxox[baprs]-[A-Za-z0-9-]{20,}\b') THEN 'Slack token'
    WHEN regexp_matches(note_text, '\bAIza[0-9A-Za-z_-]{35}\b') THEN 'Google API key'
  END AS label
  FROM maintenance_notes WHERE note_text IS NOT NULL AND note_text <> ''
) WHERE label IS NOT NULL
