-- One record per revision id.
SELECT DISTINCT ON (revision_id) * FROM wellbeing_revisions
