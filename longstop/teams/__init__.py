"""Team and player analytics: results, form, line-ups, renames and identity resolution."""
