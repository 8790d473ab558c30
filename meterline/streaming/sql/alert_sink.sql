{{stream_alerts}}
