-- Messages are relayed unchanged, so the live pair ends with the totals of the captured topic.
{{stream_complete}}
