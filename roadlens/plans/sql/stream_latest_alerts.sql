-- Final streamed current state: the batch current state.
<<latest_alerts>>
