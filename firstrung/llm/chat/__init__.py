"""Format conversations with any chat template, tracking each turn's span for loss masking."""

from firstrung.llm.chat.audit import audit_chats
from firstrung.llm.chat.formatting import format_chats
from firstrung.llm.chat.templates import TAGGED, ChatTemplate, Turn

__all__ = ["TAGGED", "ChatTemplate", "Turn", "audit_chats", "format_chats"]
