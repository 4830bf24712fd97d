-- Final streamed current state of jams: the batch current state.
<<latest_jams>>
