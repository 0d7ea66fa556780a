"""reviewlens: Spark jobs that study review comments on PRs opened by coding agents.

Part one flags review comments that suggest a refactoring and measures how often
each agent's PRs receive them; part two follows each suggestion through the PR
timeline and detector results to decide whether a later commit applied it.
"""
