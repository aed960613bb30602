SELECT * FROM listening_sessions
